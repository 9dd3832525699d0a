-- The distinct samples with a time among the warehouse's text lines, with their UTC date.
WITH fields AS (
  SELECT string_split(regexp_replace(value, '\r$', ''), chr(1)) AS f FROM raw_metrics_text
),
typed AS (
  SELECT CASE WHEN regexp_matches(f[1], '^\s*\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:[0-5]\d(\.\d{1,6})?)?\s*$')
              THEN try_cast(trim(f[1], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS TIMESTAMP) END AS t,
         list_transform(f[2:10], lambda x: CASE WHEN regexp_matches(x, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN try_cast(x AS DOUBLE) END) AS v
  FROM fields
)
SELECT DISTINCT t::DATE AS sample_date, t AS sample_time, v[1] AS cpu_load_percent, v[2] AS ram_total_gb, v[3] AS ram_used_gb,
       v[4] AS ram_free_gb, v[5] AS disk_total_gb, v[6] AS disk_used_gb, v[7] AS disk_free_gb, v[8] AS net_in_total_mb, v[9] AS net_out_total_mb
FROM typed WHERE t IS NOT NULL
