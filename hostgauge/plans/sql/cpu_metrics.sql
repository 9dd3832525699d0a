-- The CPU load column from raw readings.
SELECT host, timezone('UTC', ts) AS ts, CAST(cpu_percent AS DOUBLE) AS cpu_load_percent FROM host_counters
