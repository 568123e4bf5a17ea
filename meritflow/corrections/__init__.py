"""Merging, auditing and impact analysis of late and corrected marks."""
