-- Each object of each good response, with its place in the array.
-- uses: feed_pages
SELECT response_id, fetched_at, unnest(items) AS item, generate_subscripts(items, 1) - 1 AS item_no
FROM (SELECT *, json_extract(page, '$[*]') AS items FROM feed_pages WHERE outcome = 'ok')
