-- The employees with a high attrition risk.
-- uses: fact
SELECT * FROM fact WHERE risco_saida = 'Alto'
