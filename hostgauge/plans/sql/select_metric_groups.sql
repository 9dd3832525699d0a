-- The groups [" NET", "cpu", "gpu"] normalise to cpu and net.
SELECT timestamp, cpu_load_percent, net_in_total_mb, net_out_total_mb FROM raw_metrics
