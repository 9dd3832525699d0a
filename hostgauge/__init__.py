"""hostgauge: host telemetry on Spark.

Raw readings become typed samples, samples move between topic records, logs,
warehouse text and tables, and the trailing traffic ratio is computed as a
snapshot, a per-sample history or a continuously updated stream.
"""
