-- The sample time and the two network counters.
SELECT timestamp, net_in_total_mb, net_out_total_mb FROM raw_metrics
