-- For every distinct time t, the summary of the samples in (t - 10 minutes, t].
WITH samples AS (
  SELECT *,
         CASE WHEN regexp_matches(timestamp, '^\s*\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:[0-5]\d(\.\d{1,6})?)?\s*$')
              THEN try_cast(trim(timestamp, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS TIMESTAMP)
         END AS t,
         net_in_total_mb / nullif(net_out_total_mb, 0) AS ratio
  FROM raw_metrics
),
per_time AS (
  SELECT t, count(*) AS n, sum(ratio) AS s, count(ratio) AS c
  FROM samples WHERE t IS NOT NULL GROUP BY t
)
SELECT min(t) OVER w AS window_start_ts, t AS window_end_ts,
       sum(n) OVER w AS points_count, sum(s) OVER w / nullif(sum(c) OVER w, 0) AS avg_ratio_in_out
FROM per_time
WINDOW w AS (ORDER BY t RANGE BETWEEN INTERVAL '599999999 microseconds' PRECEDING AND CURRENT ROW)
