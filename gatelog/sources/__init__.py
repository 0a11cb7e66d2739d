"""Readers and parsers: tables, site settings, raw files, TSV, catalog dumps and specs."""
