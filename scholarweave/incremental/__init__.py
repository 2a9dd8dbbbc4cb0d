"""Stored results that are updated incrementally as authorships are added and removed."""
