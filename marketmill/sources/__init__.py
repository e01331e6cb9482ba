"""I/O for raw tables, CSV exports, persisted tables, the catalog and scratch space."""
