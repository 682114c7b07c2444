-- Customers by the month of their first order, and what they do in each month from then on.
SELECT strftime(c.cohort, '%Y-%m') AS cohort_month, m.year_month_label,
       CAST(date_diff('month', c.cohort, m.first_day) AS INTEGER) AS months_since_first, c.customers AS cohort_customers,
       count(DISTINCT CASE WHEN f.transaction_status = 'Standard Transaction' AND f.line_value > 0 THEN f.customer_key END)
           AS active_customers,
       round(count(DISTINCT CASE WHEN f.transaction_status = 'Standard Transaction' AND f.line_value > 0
                                 THEN f.customer_key END) * 100 / c.customers, 2) AS retention_pct,
       coalesce(sum(CASE WHEN f.transaction_status IN ('Standard Transaction', 'Cancellation') THEN f.line_value END), 0)
           AS net_value,
       m.period_coverage
FROM (SELECT date_trunc('month', first_order_date) AS cohort, count(*) AS customers FROM metrics GROUP BY 1) c
JOIN (SELECT year_month_label, date_trunc('month', min(full_date)) AS first_day,
             CASE WHEN day(min(full_date)) = 1 AND max(full_date) = last_day(max(full_date))
                  THEN 'Complete' ELSE 'Partial' END AS period_coverage
      FROM d_date GROUP BY 1) m ON m.first_day >= c.cohort
LEFT JOIN (SELECT mf.*, date_trunc('month', first_order_date) AS cohort FROM mf JOIN metrics USING (customer_key)) f
    ON f.cohort = c.cohort AND date_trunc('month', f.invoice_datetime) = m.first_day
GROUP BY c.cohort, m.year_month_label, m.first_day, c.customers, m.period_coverage
