"""The jobs. Each public job takes ``(spark, folder)``, where ``folder`` holds
the feed tables as ``<name>.parquet``, and returns a DataFrame; the building
blocks below them take and return DataFrames."""
