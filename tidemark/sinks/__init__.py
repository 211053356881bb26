"""Durable, idempotent sinks: reruns do not write duplicate output."""
