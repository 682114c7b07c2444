-- Primary clean rows against the fact.
SELECT c.n AS clean_source_rows, f.n AS fact_rows, c.n - f.n AS row_count_difference, c.d AS clean_distinct_source_rows,
       f.d AS fact_distinct_source_rows, c.v AS clean_source_value, f.v AS fact_source_value,
       coalesce(c.v, 0) - coalesce(f.v, 0) AS value_difference,
       CASE WHEN c.n = f.n AND c.d = f.d AND abs(coalesce(c.v, 0) - coalesce(f.v, 0)) <= 0.01 THEN 'PASS' ELSE 'FAIL' END
           AS reconciliation_status
FROM (SELECT count(*) AS n, count(DISTINCT source_row_id) AS d, sum(CAST(line_value AS DECIMAL(18, 4))) AS v FROM prim) c,
     (SELECT count(*) AS n, count(DISTINCT source_row_id) AS d, sum(line_value) AS v FROM fact) f
