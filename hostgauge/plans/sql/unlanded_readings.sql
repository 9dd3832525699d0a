-- Readings without a stored sample of the same host less than a second away.
WITH samples AS (
  SELECT host, CASE WHEN regexp_matches(timestamp, '^\s*\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:[0-5]\d(\.\d{1,6})?)?\s*$')
              THEN try_cast(trim(timestamp, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS TIMESTAMP)
         END AS t
  FROM raw_metrics
)
SELECT c.host, c.ts, count(*) AS readings
FROM (SELECT host, ts::TIMESTAMP AS ts FROM host_counters) c
WHERE NOT EXISTS (
  SELECT 1 FROM samples s
  WHERE s.host IS NOT DISTINCT FROM c.host AND s.t > c.ts - INTERVAL 1 SECOND AND s.t < c.ts + INTERVAL 1 SECOND)
GROUP BY c.host, c.ts
