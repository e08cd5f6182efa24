-- Each raw age beside its number.
-- uses: parsed_employees
SELECT dt_ingestao, id, idade, age FROM parsed_employees
