-- Each product in two complete months that follow each other.
, complete AS (
    SELECT date_trunc('month', min(full_date)) AS m FROM d_date GROUP BY year_month_label
    HAVING day(min(full_date)) = 1 AND max(full_date) = last_day(max(full_date))
),
monthly AS (
    SELECT date_trunc('month', invoice_datetime) AS m, stock_code,
           coalesce(sum(line_value) FILTER (transaction_status = 'Standard Transaction'), 0) AS gross,
           coalesce(sum(quantity) FILTER (transaction_status = 'Standard Transaction' AND unit_price > 0), 0) AS units,
           coalesce(sum(line_value) FILTER (transaction_status = 'Cancellation'), 0) AS impact
    FROM mf WHERE transaction_status IN ('Standard Transaction', 'Cancellation') GROUP BY ALL
),
compared AS (
    SELECT p.m, p.stock_code, coalesce(b.gross, 0) AS g, coalesce(a.gross, 0) AS eg, coalesce(b.units, 0) AS u,
           coalesce(a.units, 0) AS eu, coalesce(b.impact, 0) AS i, coalesce(a.impact, 0) AS ei
    FROM (SELECT DISTINCT c.m, x.stock_code FROM complete c JOIN complete d ON d.m = c.m - INTERVAL 1 MONTH
          JOIN monthly x ON x.m IN (c.m, d.m)) p
    LEFT JOIN monthly b ON b.m = p.m AND b.stock_code = p.stock_code
    LEFT JOIN monthly a ON a.m = p.m - INTERVAL 1 MONTH AND a.stock_code = p.stock_code
)
SELECT strftime(m, '%Y-%m') AS year_month_label, stock_code, v AS volume_effect,
       CASE WHEN u > 0 AND eu > 0 THEN g - eg - v ELSE 0 END AS price_effect,
       CASE WHEN u > 0 AND eu > 0 THEN 0 ELSE g - eg END AS range_effect, i - ei AS cancellation_effect,
       g - eg + i - ei AS net_change
FROM (SELECT *, CASE WHEN u > 0 AND eu > 0 THEN round((u - eu) * eg / eu, 2) ELSE 0 END AS v FROM compared)
