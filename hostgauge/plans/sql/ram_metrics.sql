-- RAM byte counts as GB, two decimals, halves to even.
SELECT host, timezone('UTC', ts) AS ts,
       round_even(ram_total_bytes / 1073741824.0, 2) AS ram_total_gb,
       round_even(ram_used_bytes / 1073741824.0, 2) AS ram_used_gb,
       round_even(ram_available_bytes / 1073741824.0, 2) AS ram_free_gb
FROM host_counters
