(
    SELECT *, if(status < 400, {{records_of_content}}, NULL) AS records
    FROM (SELECT *, body AS content FROM feed_responses)
)
