-- Disk byte counts as GB, two decimals, halves to even.
SELECT host, timezone('UTC', ts) AS ts,
       round_even(disk_total_bytes / 1073741824.0, 2) AS disk_total_gb,
       round_even(disk_used_bytes / 1073741824.0, 2) AS disk_used_gb,
       round_even(disk_free_bytes / 1073741824.0, 2) AS disk_free_gb
FROM host_counters
