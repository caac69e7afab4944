"""Readers and writers: landed files, archives, versioned tables and databases."""
