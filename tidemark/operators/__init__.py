"""Generic DataFrame transformations that work with any keys and columns."""
