-- Per year, the hires and the promotions into each role.
-- uses: past_events
SELECT
    CAST(year(day) AS INT) AS event_year,
    coalesce(CASE kind WHEN 'Admissão' THEN cargo ELSE novo_cargo END, 'Não Informado') AS cargo,
    count(*) FILTER (kind = 'Admissão') AS hires,
    count(*) FILTER (kind = 'Promoção') AS promotions,
    promotions / count(*) AS internal_share
FROM past_events
WHERE kind IN ('Admissão', 'Promoção')
GROUP BY 1, 2
