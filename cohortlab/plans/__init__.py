"""End-to-end jobs. Each job takes ``(spark, data_dir)``, where ``data_dir``
holds the source tables as ``<name>.parquet``, and returns a DataFrame."""
