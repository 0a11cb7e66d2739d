"""Traffic and usage reports."""
