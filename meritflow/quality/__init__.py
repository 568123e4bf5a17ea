"""Data quality checks that catch input errors before they affect results."""
