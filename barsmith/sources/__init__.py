"""Sources and sinks: Parquet feeds, CSV, dated snapshots, versioned tables, pages, JDBC."""
