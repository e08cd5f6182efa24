-- Each spelling of a role or department, with the commonest of its variants.
-- uses: employees
SELECT
    field_name,
    spelling,
    employees,
    first_value(spelling) OVER (variants ORDER BY employees DESC, spelling) AS preferred,
    count(*) OVER variants AS variant_count
FROM (
    SELECT field_name, spelling, count(*) AS employees
    FROM (
        SELECT unnest(['cargo', 'area']) AS field_name, unnest([cargo, area]) AS spelling
        FROM employees
    )
    GROUP BY ALL
)
WINDOW variants AS (
    PARTITION BY
        field_name,
        trim(regexp_replace(lower(strip_accents(spelling)), '[ \t\xA0]+', ' ', 'g'), ' ')
)
