"""Batch tables and streaming file sources, always read with an explicit schema."""
