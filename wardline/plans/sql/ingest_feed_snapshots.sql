WITH pages AS (
    SELECT strftime(run_at, '%Y%m%d_%H%M%S') AS snapshot, page,
           first(len(records) ORDER BY attempt, response_id)
               FILTER (attempt <= 4 AND records IS NOT NULL) AS page_records
    FROM {{parsed_responses}}
    GROUP BY 1, 2
)
SELECT snapshot, count(*) AS pages, count(*) - count(page_records) AS failed_pages, failed_pages = 0 AS landed,
       if(landed, sum(page_records), 0)::BIGINT AS records
FROM pages
GROUP BY snapshot
