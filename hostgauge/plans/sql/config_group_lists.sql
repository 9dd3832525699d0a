-- Each config's metric list normalised into the known groups in fixed order and their columns.
WITH names AS (
  SELECT config_id,
         list_transform(coalesce(metrics, []), lambda x: lower(trim(x, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))) AS n
  FROM producer_configs
),
g AS (
  SELECT config_id, list_filter(['cpu', 'ram', 'disk', 'net'], lambda x: list_contains(n, x)) AS groups
  FROM names
)
SELECT config_id, groups,
       list_concat(['timestamp'],
         flatten(list_transform(groups, lambda x: CASE x
           WHEN 'cpu' THEN ['cpu_load_percent']
           WHEN 'ram' THEN ['ram_total_gb', 'ram_used_gb', 'ram_free_gb']
           WHEN 'disk' THEN ['disk_total_gb', 'disk_used_gb', 'disk_free_gb']
           ELSE ['net_in_total_mb', 'net_out_total_mb'] END))) AS sample_columns
FROM g
