"""Readers of landed data and the versioned store for published tables."""
