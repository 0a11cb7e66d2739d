"""Structured Streaming jobs. Each returns unstarted writers, so callers pick the trigger."""
