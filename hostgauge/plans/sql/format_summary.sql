-- The trailing summary in its stored form.
WITH samples AS (
  SELECT *,
         CASE WHEN regexp_matches(timestamp, '^\s*\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:[0-5]\d(\.\d{1,6})?)?\s*$')
              THEN try_cast(trim(timestamp, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS TIMESTAMP)
         END AS t,
         net_in_total_mb / nullif(net_out_total_mb, 0) AS ratio
  FROM raw_metrics
),
anchor AS (SELECT max(t) AS a FROM samples),
summary AS (
  SELECT min(t) AS ws, max(t) AS we, count(*) AS n, avg(ratio) AS r
  FROM samples, anchor WHERE t > a - INTERVAL 10 MINUTE AND t <= a HAVING count(*) > 0
)
SELECT CASE WHEN microsecond(ws) % 1000000 = 0 THEN strftime(ws, '%Y-%m-%d %H:%M:%S')
            ELSE strftime(ws, '%Y-%m-%d %H:%M:%S.%f') END AS window_start_ts,
       CASE WHEN microsecond(we) % 1000000 = 0 THEN strftime(we, '%Y-%m-%d %H:%M:%S')
            ELSE strftime(we, '%Y-%m-%d %H:%M:%S.%f') END AS window_end_ts,
       n AS points_count, r AS avg_ratio_in_out
FROM summary
