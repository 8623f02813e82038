"""Idempotent writes to shared storage, so retries and restarts never lose or duplicate rows."""
