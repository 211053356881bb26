"""Runners and stateful operators for restartable streaming jobs."""
