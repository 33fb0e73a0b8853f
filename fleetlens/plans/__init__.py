"""End-to-end jobs over a folder of telemetry tables; each takes (spark, data_dir, **options)."""
