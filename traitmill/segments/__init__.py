"""Segment selection, export and history analysis."""
