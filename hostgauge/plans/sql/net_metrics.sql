-- Cumulative network byte counters as MB, two decimals, halves to even.
SELECT host, timezone('UTC', ts) AS ts,
       round_even(net_recv_bytes / 1048576.0, 2) AS net_in_total_mb,
       round_even(net_sent_bytes / 1048576.0, 2) AS net_out_total_mb
FROM host_counters
