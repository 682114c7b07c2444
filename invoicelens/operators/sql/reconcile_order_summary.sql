-- Fact against the order summary.
SELECT f.d AS fact_distinct_invoices, s.n AS summary_rows, s.d AS summary_distinct_invoices, f.v AS fact_total_value,
       s.v AS summary_total_value, coalesce(f.v, 0) - coalesce(s.v, 0) AS value_difference,
       CASE WHEN f.d = s.n AND s.n = s.d AND abs(coalesce(f.v, 0) - coalesce(s.v, 0)) <= 0.01 THEN 'PASS' ELSE 'FAIL' END
           AS reconciliation_status
FROM (SELECT count(DISTINCT invoice_no) AS d, sum(line_value) AS v FROM fact) f,
     (SELECT count(*) AS n, count(DISTINCT invoice_no) AS d, sum(total_document_value) AS v FROM osum) s
