-- Free disk space 30 days ahead, on the least-squares line through each host's last 30 days.
WITH samples AS (
  SELECT host, disk_free_gb AS free, CASE WHEN regexp_matches(timestamp, '^\s*\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:[0-5]\d(\.\d{1,6})?)?\s*$')
              THEN try_cast(trim(timestamp, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS TIMESTAMP)
         END AS t
  FROM raw_metrics WHERE disk_free_gb IS NOT NULL
),
recent AS (
  SELECT *, epoch_us(t - newest) / 86400e6 AS days
  FROM (SELECT *, max(t) OVER (PARTITION BY host) AS newest FROM samples WHERE t IS NOT NULL)
  WHERE t > newest - INTERVAL 30 DAY
)
SELECT host, count(*) AS samples, max(t) AS last_sample_ts,
       CASE WHEN min(t) = max(t) THEN avg(free) ELSE regr_intercept(free, days) + 30 * regr_slope(free, days) END AS forecast_free_gb
FROM recent GROUP BY host
