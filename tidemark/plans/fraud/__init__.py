"""Card-testing fraud detection: a small test payment immediately followed by a large one."""
