"""Input tables, landed feed files and their declared schemas."""
