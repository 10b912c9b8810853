WITH slotted AS (SELECT *, time_bucket(INTERVAL 12 HOURS, run_at) AS slot_start FROM feed_responses),
schedule AS (
    SELECT unnest(generate_series(min(slot_start), max(slot_start), INTERVAL 12 HOURS)) AS slot_start FROM slotted
)
SELECT slot_start, count(DISTINCT run_at) AS runs, count(response_id) AS requests,
       count(response_id) FILTER (attempt > 1) AS retries,
       count(response_id) FILTER (status IS NULL) AS timeouts,
       count(response_id) FILTER (status >= 400) AS http_errors,
       max(elapsed_ms) FILTER (status IS NOT NULL) AS slowest_ms
FROM schedule LEFT JOIN slotted USING (slot_start)
GROUP BY slot_start
