"""Jobs that connect operators to storage: ingestion, builds, quality checks, reporting and incremental updates."""
