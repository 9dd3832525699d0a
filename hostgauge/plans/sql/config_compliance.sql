-- Metric groups that each config version enables, with its samples and those that carry the group.
WITH samples AS (
  SELECT *, CASE WHEN regexp_matches(timestamp, '^\s*\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:[0-5]\d(\.\d{1,6})?)?\s*$')
              THEN try_cast(trim(timestamp, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS TIMESTAMP)
         END AS t
  FROM raw_metrics
),
covered AS (
  SELECT s.*, (SELECT c.config_id FROM producer_configs c
               WHERE c.host IS NOT DISTINCT FROM s.host AND c.updated_at <= s.t
               ORDER BY c.updated_at DESC, c.config_id DESC LIMIT 1) AS config_id
  FROM (SELECT row_number() OVER () AS n, * FROM samples WHERE t IS NOT NULL) s
),
counts AS (
  SELECT config_id, count(*) AS samples, count(cpu_load_percent) AS cpu,
         count(coalesce(ram_total_gb, ram_used_gb, ram_free_gb)) AS ram,
         count(coalesce(disk_total_gb, disk_used_gb, disk_free_gb)) AS disk,
         count(coalesce(net_in_total_mb, net_out_total_mb)) AS net
  FROM covered GROUP BY config_id
),
configs AS (
  SELECT config_id, metrics, FALSE AS missing FROM producer_configs
  UNION ALL SELECT NULL, NULL, TRUE FROM counts WHERE config_id IS NULL
)
SELECT c.config_id, g.metric_group,
       c.metrics IS NULL OR list_contains(list_transform(c.metrics, lambda m: lower(trim(m, ' ' || chr(9) || chr(10)))), g.metric_group) AS enabled,
       coalesce(k.samples, 0) AS samples,
       coalesce(CASE g.metric_group WHEN 'cpu' THEN k.cpu WHEN 'ram' THEN k.ram WHEN 'disk' THEN k.disk ELSE k.net END, 0) AS carrying
FROM configs c CROSS JOIN (VALUES ('cpu'), ('ram'), ('disk'), ('net')) g(metric_group)
LEFT JOIN counts k ON c.config_id IS NOT DISTINCT FROM k.config_id
