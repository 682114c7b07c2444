-- Merchandise codes whose description varies or is missing.
SELECT stock_code, count(*) AS total_rows, count(DISTINCT lower(strip_accents(description))) AS distinct_descriptions,
       count(*) FILTER (WHERE description IS NULL) AS missing_descriptions
FROM prim WHERE transaction_category = 'Merchandise'
GROUP BY 1
HAVING count(DISTINCT lower(strip_accents(description))) > 1 OR count(*) FILTER (WHERE description IS NULL) > 0
