"""Readers of landed inputs and the versioned store of derived tables."""
