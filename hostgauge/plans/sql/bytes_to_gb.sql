-- Every byte counter in binary GB, two decimals, halves to even.
SELECT host, timezone('UTC', ts) AS ts,
       round_even(ram_total_bytes / 1073741824.0, 2) AS ram_total_gb,
       round_even(ram_used_bytes / 1073741824.0, 2) AS ram_used_gb,
       round_even(ram_available_bytes / 1073741824.0, 2) AS ram_available_gb,
       round_even(disk_total_bytes / 1073741824.0, 2) AS disk_total_gb,
       round_even(disk_used_bytes / 1073741824.0, 2) AS disk_used_gb,
       round_even(disk_free_bytes / 1073741824.0, 2) AS disk_free_gb,
       round_even(net_recv_bytes / 1073741824.0, 2) AS net_recv_gb,
       round_even(net_sent_bytes / 1073741824.0, 2) AS net_sent_gb
FROM host_counters
