"""I/O for the provider, the raw folder, tables and JSON payloads."""
