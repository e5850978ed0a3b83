"""DataFrame transforms: ingest, clean, star schema, analytics, profiling, enrichment."""
