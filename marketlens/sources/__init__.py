"""Table sources and sinks: Parquet catalog, raw CSV ingest, warehouse load, JDBC."""
