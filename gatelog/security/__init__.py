"""Security analytics: user attribution and anomaly detection."""
