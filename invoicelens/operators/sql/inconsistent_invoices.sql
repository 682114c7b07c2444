-- Invoices whose lines disagree.
SELECT * FROM (
    SELECT invoice_no, count(*) AS transaction_lines, count(DISTINCT invoice_datetime) AS distinct_datetimes,
           count(DISTINCT date_key) AS distinct_dates, count(DISTINCT customer_key) AS distinct_customers,
           count(DISTINCT country_key) AS distinct_countries, count(DISTINCT transaction_status) AS distinct_statuses,
           min(invoice_datetime) AS first_recorded_at, max(invoice_datetime) AS last_recorded_at
    FROM fact GROUP BY 1)
WHERE distinct_datetimes > 1 OR distinct_dates > 1 OR distinct_customers > 1 OR distinct_countries > 1
   OR distinct_statuses > 1
