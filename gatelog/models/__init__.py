"""Models trained on the log or the rollup store."""
