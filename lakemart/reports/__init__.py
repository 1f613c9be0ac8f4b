"""Transformations that build dashboard and operational reports from cleaned tables."""
