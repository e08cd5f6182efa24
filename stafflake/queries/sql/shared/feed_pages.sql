-- Each response with its outcome.
SELECT
    *,
    CASE
        WHEN status_code IS NULL THEN 'no_answer'
        WHEN status_code >= 400 THEN 'http_error'
        WHEN json_type(page) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(page, '$[*]'))
            THEN 'ok'
        ELSE 'malformed'
    END AS outcome
FROM (SELECT *, CASE WHEN json_valid(body_text) THEN body_text END AS page FROM movement_responses)
