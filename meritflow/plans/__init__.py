"""Scoring rules implemented as DataFrame transformations, shared by all jobs."""
