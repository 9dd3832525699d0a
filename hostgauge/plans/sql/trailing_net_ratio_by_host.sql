-- Per host, the trailing ten-minute summary ending at that host's newest time.
WITH samples AS (
  SELECT *,
         CASE WHEN regexp_matches(timestamp, '^\s*\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:[0-5]\d(\.\d{1,6})?)?\s*$')
              THEN try_cast(trim(timestamp, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS TIMESTAMP)
         END AS t,
         net_in_total_mb / nullif(net_out_total_mb, 0) AS ratio
  FROM raw_metrics
),
anchors AS (SELECT host, max(t) AS a FROM samples WHERE t IS NOT NULL GROUP BY host)
SELECT s.host, min(t) AS window_start_ts, max(t) AS window_end_ts, count(*) AS points_count,
       avg(ratio) AS avg_ratio_in_out
FROM samples s JOIN anchors x ON s.host IS NOT DISTINCT FROM x.host
WHERE t > a - INTERVAL 10 MINUTE AND t <= a
GROUP BY s.host
