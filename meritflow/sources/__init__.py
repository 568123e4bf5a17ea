"""Input table sources: folders, catalogs, databases and text files."""
