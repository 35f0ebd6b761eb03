"""Output sinks with atomic, idempotent writes."""
