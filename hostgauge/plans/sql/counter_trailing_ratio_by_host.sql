-- Per host, the trailing summary from raw readings rounded to MB.
WITH points AS (
  SELECT host, timezone('UTC', ts) AS t,
         round_even(net_recv_bytes / 1048576.0, 2) / nullif(round_even(net_sent_bytes / 1048576.0, 2), 0) AS ratio
  FROM host_counters
),
anchors AS (SELECT host, max(t) AS a FROM points GROUP BY host)
SELECT p.host, min(t) AS window_start_ts, max(t) AS window_end_ts, count(*) AS points_count,
       avg(ratio) AS avg_ratio_in_out
FROM points p JOIN anchors x ON p.host IS NOT DISTINCT FROM x.host
WHERE t > a - INTERVAL 10 MINUTE AND t <= a
GROUP BY p.host
