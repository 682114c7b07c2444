-- Complete months ranked by net sales and cancellation rate.
SELECT year_month_label, net AS net_merchandise_sales, rate AS cancellation_value_rate_pct,
       CAST(rank() OVER (ORDER BY net DESC) AS INTEGER) AS net_sales_rank,
       CAST(rank() OVER (ORDER BY rate DESC NULLS LAST) AS INTEGER) AS cancellation_rate_rank
FROM (
    SELECT d.year_month_label,
           sum(CASE WHEN transaction_status IN ('Standard Transaction', 'Cancellation') THEN line_value ELSE 0 END) AS net,
           round(abs(sum(CASE WHEN transaction_status = 'Cancellation' THEN line_value ELSE 0 END)) * 100
                 / nullif(sum(CASE WHEN transaction_status = 'Standard Transaction' THEN line_value ELSE 0 END), 0), 2) AS rate
    FROM mf JOIN d_date d USING (date_key) GROUP BY 1) m
WHERE year_month_label IN (
    SELECT year_month_label FROM d_date GROUP BY 1
    HAVING min(full_date) = date_trunc('month', min(full_date)) AND max(full_date) = last_day(max(full_date)))
