"""Jobs and ready-made queries that wire sources, operators and sinks together.

Each query function takes ``(spark, data_dir)``, where ``data_dir`` holds the
stored tables as ``<name>.parquet``, and returns a DataFrame.
"""
