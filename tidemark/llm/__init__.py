"""LLM training data preparation: filtering, scoring, deduplication and mixing.

Nothing else in the library depends on this subpackage. Its operators share three conventions:

- They read only the specified columns, so other columns may have any name. Added columns
  overwrite existing columns of the same name, and all others pass through unchanged.
- An empty input produces an empty result with the usual schema.
- Each text is processed whole. Task memory scales with the longest text, not the partition size.
"""
