"""Per-row iterative computations."""
