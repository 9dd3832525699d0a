-- Usage per host and hour; traffic is what the cumulative counters rose by, all of the new value after a fall.
WITH samples AS (
  SELECT *, CASE WHEN regexp_matches(timestamp, '^\s*\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:[0-5]\d(\.\d{1,6})?)?\s*$')
              THEN try_cast(trim(timestamp, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS TIMESTAMP)
         END AS t
  FROM raw_metrics
),
received AS (
  SELECT host, date_trunc('hour', t) AS hour_start,
         sum(CASE WHEN before IS NULL THEN 0 WHEN v >= before THEN v - before ELSE v END) AS mb
  FROM (SELECT host, t, net_in_total_mb AS v, lag(net_in_total_mb) OVER (PARTITION BY host ORDER BY t, net_in_total_mb) AS before
        FROM samples WHERE t IS NOT NULL AND net_in_total_mb IS NOT NULL)
  GROUP BY ALL
),
sent AS (
  SELECT host, date_trunc('hour', t) AS hour_start,
         sum(CASE WHEN before IS NULL THEN 0 WHEN v >= before THEN v - before ELSE v END) AS mb
  FROM (SELECT host, t, net_out_total_mb AS v, lag(net_out_total_mb) OVER (PARTITION BY host ORDER BY t, net_out_total_mb) AS before
        FROM samples WHERE t IS NOT NULL AND net_out_total_mb IS NOT NULL)
  GROUP BY ALL
),
hours AS (
  SELECT host, date_trunc('hour', t) AS hour_start, count(*) AS samples, avg(cpu_load_percent) AS avg_cpu,
         max(cpu_load_percent) AS max_cpu, max(ram_used_gb) AS ram, min(disk_free_gb) AS disk
  FROM samples WHERE t IS NOT NULL GROUP BY ALL
)
SELECT h.host, h.hour_start, samples, avg_cpu AS avg_cpu_percent, max_cpu AS max_cpu_percent,
       ram AS max_ram_used_gb, disk AS min_disk_free_gb, r.mb AS received_mb, s.mb AS sent_mb
FROM hours h
LEFT JOIN received r ON h.host IS NOT DISTINCT FROM r.host AND h.hour_start = r.hour_start
LEFT JOIN sent s ON h.host IS NOT DISTINCT FROM s.host AND h.hour_start = s.hour_start
