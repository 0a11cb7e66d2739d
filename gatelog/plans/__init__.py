"""Batch jobs that process logs from delivery through to the rollup store."""
