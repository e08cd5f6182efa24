-- Each fact row as a JSON object, without its id beside it.
-- uses: export_fact_json
SELECT record FROM export_fact_json
