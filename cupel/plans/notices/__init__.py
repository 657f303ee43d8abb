"""Object-created notifications and alerts, delivered at least once as JSON envelopes."""
