"""Sources and sinks: typed CSV scans, lineage columns, versioned Parquet layers."""
