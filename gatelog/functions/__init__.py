"""Shared column expressions for text, timestamps, URLs and paths."""
