"""Folders on the shared file system: scratch space and versioned outputs."""
