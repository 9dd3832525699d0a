-- Each sample's in/out ratio; NULL when either is NULL or the divisor is 0.
SELECT timestamp, net_in_total_mb, net_out_total_mb,
       net_in_total_mb / nullif(net_out_total_mb, 0) AS ratio_in_out
FROM raw_metrics
