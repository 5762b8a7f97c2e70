"""Models trained on the record archive."""
