SELECT count(*) AS files, count(*) FILTER (is_json) AS json_files, count(DISTINCT snapshot_at) AS snapshots,
       min(snapshot_at) AS first_snapshot, max(snapshot_at) AS last_snapshot,
       coalesce(sum(strlen(content)), 0)::BIGINT AS total_bytes
FROM {{stamped_files}}
