"""Reports and file exports published by an exam office."""
