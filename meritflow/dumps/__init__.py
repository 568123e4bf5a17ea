"""Parallel loading of MySQL dump files, regardless of individual file size."""
