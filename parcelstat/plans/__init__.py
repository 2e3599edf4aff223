"""The jobs: each is a function of ``(spark, data_dir, ...)`` returning a DataFrame.

``data_dir`` holds one Parquet table per source (``<name>.parquet``).
"""
