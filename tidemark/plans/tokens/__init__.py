"""Token counts over comma-separated text lines."""
