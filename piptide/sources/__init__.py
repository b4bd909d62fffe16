"""Data I/O: schema definitions, file formats and the shared workspace for intermediate tables."""
