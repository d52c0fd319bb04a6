"""Table readers and writers: Parquet scans, raw inventory lines, telemetry payloads, sinks."""
