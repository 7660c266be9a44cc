"""Structured Streaming forms of the telemetry and shop jobs, checkpointed and restartable."""
