-- Silences of ten minutes or more between a host's times, and up to the newest time of all hosts.
WITH times AS (
  SELECT DISTINCT host, t FROM (SELECT host, CASE WHEN regexp_matches(timestamp, '^\s*\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:[0-5]\d(\.\d{1,6})?)?\s*$')
              THEN try_cast(trim(timestamp, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS TIMESTAMP)
         END AS t
  FROM raw_metrics) WHERE t IS NOT NULL
),
following AS (
  SELECT host, t AS last_seen, lead(t) OVER (PARTITION BY host ORDER BY t) AS back_at, max(t) OVER () AS newest FROM times
)
SELECT host, last_seen, back_at, epoch_us(coalesce(back_at, newest) - last_seen) / 1e6 AS silent_seconds
FROM following WHERE coalesce(back_at, newest) - last_seen >= INTERVAL 10 MINUTE
