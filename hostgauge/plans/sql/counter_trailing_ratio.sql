-- The trailing summary from raw readings, counters rounded to MB (halves to even).
WITH points AS (
  SELECT timezone('UTC', ts) AS t,
         round_even(net_recv_bytes / 1048576.0, 2) / nullif(round_even(net_sent_bytes / 1048576.0, 2), 0) AS ratio
  FROM host_counters
),
anchor AS (SELECT max(t) AS a FROM points)
SELECT min(t) AS window_start_ts, max(t) AS window_end_ts, count(*) AS points_count,
       avg(ratio) AS avg_ratio_in_out
FROM points, anchor
WHERE t > a - INTERVAL 10 MINUTE AND t <= a
HAVING count(*) > 0
