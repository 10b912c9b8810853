WITH snapshots AS (
    SELECT snapshot_at, sum(len(records))::BIGINT AS total FROM {{json_files}} WHERE snapshot_at IS NOT NULL
    GROUP BY snapshot_at HAVING total > 0
),
cells AS (
    SELECT snapshot_at, name, type <> 'NULL' AS filled FROM {{file_members}}
    UNION ALL
    SELECT snapshot_at, unnest({{field_names}}), false FROM snapshots
)
SELECT snapshot_at, name AS field_name, total AS records, count(*) FILTER (filled) AS with_value,
       CASE WHEN NOT list_contains({{field_names}}, name) THEN 'unexpected'
            WHEN with_value = 0 THEN 'missing'
            WHEN with_value = total THEN 'complete'
            ELSE 'sparse'
       END AS status
FROM cells JOIN snapshots USING (snapshot_at)
GROUP BY snapshot_at, name, total
