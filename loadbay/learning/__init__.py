"""Jobs that learn from loaded data to repair values that a load dropped or corrupted."""
