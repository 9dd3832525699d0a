-- Raw readings converted into samples in the stored layout, all groups on.
SELECT CASE WHEN microsecond(timezone('UTC', ts)) % 1000000 = 0 THEN strftime(timezone('UTC', ts), '%Y-%m-%dT%H:%M:%S') ELSE strftime(timezone('UTC', ts), '%Y-%m-%dT%H:%M:%S.%f') END AS timestamp,
       CAST(cpu_percent AS DOUBLE) AS cpu_load_percent,
       round_even(ram_total_bytes / 1073741824.0, 2) AS ram_total_gb,
       round_even(ram_used_bytes / 1073741824.0, 2) AS ram_used_gb,
       round_even(ram_available_bytes / 1073741824.0, 2) AS ram_free_gb,
       round_even(disk_total_bytes / 1073741824.0, 2) AS disk_total_gb,
       round_even(disk_used_bytes / 1073741824.0, 2) AS disk_used_gb,
       round_even(disk_free_bytes / 1073741824.0, 2) AS disk_free_gb,
       round_even(net_recv_bytes / 1048576.0, 2) AS net_in_total_mb,
       round_even(net_sent_bytes / 1048576.0, 2) AS net_out_total_mb,
       host
FROM host_counters
