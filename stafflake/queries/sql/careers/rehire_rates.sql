-- Per reason for leaving, how many ended spells were followed by another, and how soon.
-- uses: employment_spells, exit_records
SELECT
    coalesce(exit_records.motivo, 'Não Informado') AS motivo,
    count(*) AS exits,
    count(next.id) AS rehires,
    count(next.id) / count(*) AS rehire_rate,
    median(next.start_date - ended.end_date) AS median_days_away
FROM employment_spells AS ended
JOIN exit_records ON exit_records.id = ended.id AND exit_date = ended.end_date
LEFT JOIN employment_spells AS next ON next.id = ended.id AND next.spell_no = ended.spell_no + 1
GROUP BY ALL
