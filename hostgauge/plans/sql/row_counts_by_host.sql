-- Per host: all rows, rows with a time, rows in the host's trailing window.
WITH samples AS (
  SELECT *,
         CASE WHEN regexp_matches(timestamp, '^\s*\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:[0-5]\d(\.\d{1,6})?)?\s*$')
              THEN try_cast(trim(timestamp, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS TIMESTAMP)
         END AS t,
         net_in_total_mb / nullif(net_out_total_mb, 0) AS ratio
  FROM raw_metrics
),
anchors AS (SELECT host, max(t) AS a FROM samples GROUP BY host)
SELECT s.host, count(*) AS total_rows, count(t) AS timed_rows,
       count(*) FILTER (WHERE t > a - INTERVAL 10 MINUTE AND t <= a) AS window_rows
FROM samples s JOIN anchors x ON s.host IS NOT DISTINCT FROM x.host
GROUP BY s.host
