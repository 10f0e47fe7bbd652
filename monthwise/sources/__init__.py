"""Table scans, database reads, ingest writers and chart-series export."""
