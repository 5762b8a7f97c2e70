"""Reusable, skew-resistant DataFrame transformations. None sends a hot key to a single task."""
