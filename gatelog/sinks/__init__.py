"""Crash-safe sinks that support partition-level overwrites."""
