-- The outcome of each fetch, and whether its URL was ever served.
-- uses: feed_pages
SELECT
    response_id,
    url,
    outcome,
    CASE WHEN outcome = 'ok' THEN CAST(json_array_length(page) AS BIGINT) END AS event_count,
    bool_or(outcome = 'ok') OVER (PARTITION BY url) AS url_served
FROM feed_pages
