"""Analytical queries over exam results and the student roster."""
