-- Reading times as ISO text, six fraction digits unless the fraction is zero.
SELECT host, timezone('UTC', ts) AS ts,
       CASE WHEN microsecond(timezone('UTC', ts)) % 1000000 = 0 THEN strftime(timezone('UTC', ts), '%Y-%m-%dT%H:%M:%S') ELSE strftime(timezone('UTC', ts), '%Y-%m-%dT%H:%M:%S.%f') END AS ts_text
FROM host_counters
