"""Pattern matching and segmentation over stored user events."""
