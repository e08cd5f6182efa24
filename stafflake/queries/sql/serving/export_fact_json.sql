-- Each fact row as a JSON object.
-- uses: fact
SELECT id, CAST(to_json(fact) AS VARCHAR) AS record FROM fact
