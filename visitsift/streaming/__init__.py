"""Structured Streaming jobs. Each can be stopped at any moment and restarted from its checkpoint."""
