"""Models fitted on cleaned orders."""
