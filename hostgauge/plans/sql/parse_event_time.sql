-- Samples with the text time replaced by the parsed time.
WITH samples AS (
  SELECT *,
         CASE WHEN regexp_matches(timestamp, '^\s*\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:[0-5]\d(\.\d{1,6})?)?\s*$')
              THEN try_cast(trim(timestamp, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS TIMESTAMP)
         END AS t,
         net_in_total_mb / nullif(net_out_total_mb, 0) AS ratio
  FROM raw_metrics
)
SELECT t AS timestamp, cpu_load_percent, ram_total_gb, ram_used_gb, ram_free_gb, disk_total_gb,
       disk_used_gb, disk_free_gb, net_in_total_mb, net_out_total_mb, host
FROM samples
