-- Staging typed as the clean layer types it, the clean layer, the four dimensions and the
-- fact, written as DuckDB CTEs over the tables retail_lines, code_categories and
-- country_aliases. Each query file adds one final SELECT over these names.
typed AS (
    SELECT
        raw_row_id AS source_row_id,
        trim(invoice_no_raw) AS invoice_no,
        upper(trim(stock_code_raw)) AS stock_code,
        nullif(trim(description_raw), '') AS description,
        CASE WHEN regexp_full_match(trim(quantity_raw), '-?[0-9]+')
             THEN try_cast(trim(quantity_raw) AS BIGINT) END AS quantity,
        CASE WHEN regexp_full_match(trim(invoice_date_raw), '[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4} [0-9]{1,2}:[0-9]{2}')
             THEN try_strptime(trim(invoice_date_raw), '%d.%m.%Y %H:%M') END AS invoice_datetime,
        CASE WHEN regexp_full_match(trim(unit_price_raw), '-?[0-9]+([.][0-9]+)?')
             THEN try_cast(trim(unit_price_raw) AS DECIMAL(12, 4)) END AS unit_price,
        try_cast(nullif(trim(customer_id_raw), '') AS BIGINT) AS customer_id,
        trim(country_raw) AS country,
        coalesce(upper(left(trim(invoice_no_raw), 1)) = 'C', false) AS is_cancel
    FROM retail_lines
),
categorised AS (
    SELECT t.*,
        quantity * unit_price AS line_value,
        coalesce((SELECT r.transaction_category FROM code_categories r
                  WHERE (r.match_kind = 'exact' AND t.stock_code = upper(trim(r.code_pattern)))
                     OR (r.match_kind = 'like' AND t.stock_code LIKE upper(trim(r.code_pattern)))
                  ORDER BY r.rule_order LIMIT 1), 'Merchandise') AS transaction_category,
        CASE WHEN is_cancel THEN 'Cancellation' WHEN quantity < 0 THEN 'Inventory Adjustment'
             ELSE 'Standard Transaction' END AS transaction_status,
        CASE WHEN quantity > 0 THEN 'Positive' WHEN quantity < 0 THEN 'Negative' ELSE 'Zero' END AS quantity_movement
    FROM typed t
),
clean AS (
    SELECT *,
        row_number() OVER (PARTITION BY invoice_no, stock_code, lower(strip_accents(description)), quantity,
                           invoice_datetime, unit_price, customer_id, lower(strip_accents(country))
                           ORDER BY source_row_id) AS duplicate_rank
    FROM categorised
),
prim AS (SELECT * FROM clean WHERE duplicate_rank = 1),
canon_groups AS (
    SELECT stock_code, lower(strip_accents(description)) AS k, min(description) AS canonical_description,
           count(*) AS description_rows, max(invoice_datetime) AS last_used_at
    FROM prim
    WHERE transaction_category = 'Merchandise' AND description IS NOT NULL
      AND transaction_status IN ('Standard Transaction', 'Cancellation')
    GROUP BY 1, 2
),
canon AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY stock_code
                                     ORDER BY description_rows DESC, last_used_at DESC NULLS LAST, k) AS r
        FROM canon_groups) WHERE r = 1
),
coverage AS (
    SELECT c.stock_code,
        CASE WHEN c.transaction_category = 'Merchandise'
             THEN coalesce(n.canonical_description, 'Unknown Product [' || c.stock_code || ']')
             ELSE c.transaction_category END AS item_description,
        c.transaction_category,
        CASE WHEN c.transaction_category = 'Merchandise' THEN 1 ELSE 0 END AS is_merchandise
    FROM (SELECT stock_code, min(transaction_category) AS transaction_category FROM prim
          WHERE stock_code IS NOT NULL GROUP BY 1) c
    LEFT JOIN canon n USING (stock_code)
),
d_item AS (
    SELECT row_number() OVER (ORDER BY stock_code) AS item_key, * FROM coverage
),
d_customer AS (
    SELECT 1 AS customer_key, CAST(NULL AS BIGINT) AS customer_id, 'Unidentified Customer' AS customer_label,
           0 AS is_identified
    UNION ALL
    SELECT 1 + row_number() OVER (ORDER BY customer_id), customer_id, 'Customer ' || customer_id, 1
    FROM (SELECT DISTINCT customer_id FROM prim WHERE customer_id IS NOT NULL)
),
aliases AS (
    SELECT lower(strip_accents(trim(source_country))) AS k, min(country_name) AS country_name,
           min(is_domestic) AS is_domestic
    FROM country_aliases GROUP BY 1
),
d_country AS (
    SELECT row_number() OVER (ORDER BY s.k) AS country_key, s.source_country,
           coalesce(a.country_name, s.source_country) AS country_name, coalesce(a.is_domestic, 0) AS is_domestic,
           s.k
    FROM (SELECT lower(strip_accents(country)) AS k, min(country) AS source_country FROM prim
          WHERE country IS NOT NULL GROUP BY 1) s
    LEFT JOIN aliases a USING (k)
),
d_date AS (
    SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date,
           year(d) AS calendar_year, quarter(d) AS quarter_number, 'Q' || quarter(d) AS quarter_label,
           month(d) AS month_number, strftime(d, '%B') AS month_name, strftime(d, '%b') AS month_short,
           strftime(d, '%Y-%m') AS year_month_label, year(d) * 100 + month(d) AS year_month_sort,
           day(d) AS day_of_month, strftime(d, '%A') AS day_name, isodow(d) AS day_of_week_number,
           week(d) AS week_of_year, CASE WHEN isodow(d) >= 6 THEN 1 ELSE 0 END AS is_weekend
    FROM (SELECT unnest(generate_series(min(CAST(invoice_datetime AS DATE)), max(CAST(invoice_datetime AS DATE)),
                                        INTERVAL 1 DAY)) AS d FROM prim)
),
fact AS (
    SELECT row_number() OVER (ORDER BY p.source_row_id) AS transaction_key, p.source_row_id, p.invoice_no,
           p.invoice_datetime, hour(p.invoice_datetime) AS invoice_hour, dd.date_key, i.item_key, c.customer_key,
           k.country_key, CAST(p.quantity AS INTEGER) AS quantity, p.unit_price,
           CAST(p.quantity * p.unit_price AS DECIMAL(18, 4)) AS line_value, p.transaction_status,
           p.quantity_movement, CASE WHEN p.is_cancel THEN 1 ELSE 0 END AS is_cancellation
    FROM prim p
    JOIN d_date dd ON CAST(p.invoice_datetime AS DATE) = dd.full_date
    JOIN d_item i ON p.stock_code = i.stock_code
    JOIN d_customer c ON p.customer_id IS NOT DISTINCT FROM c.customer_id
    JOIN d_country k ON lower(strip_accents(p.country)) = k.k
),
fi AS (
    SELECT f.*, i.stock_code, i.item_description, i.transaction_category, i.is_merchandise
    FROM fact f JOIN d_item i USING (item_key)
),
mf AS (SELECT * FROM fi WHERE is_merchandise = 1)
,
metrics AS (
    SELECT c.customer_key, c.customer_id, c.customer_label, m.first_order_date, m.last_order_date,
           CAST(date_diff('day', m.last_order_date, (SELECT max(full_date) + INTERVAL 1 DAY FROM d_date)) AS INTEGER)
               AS recency_days,
           m.frequency_orders, m.monetary_net_value
    FROM (SELECT customer_key,
                 min(CASE WHEN transaction_status = 'Standard Transaction' AND line_value > 0
                          THEN CAST(invoice_datetime AS DATE) END) AS first_order_date,
                 max(CASE WHEN transaction_status = 'Standard Transaction' AND line_value > 0
                          THEN CAST(invoice_datetime AS DATE) END) AS last_order_date,
                 count(DISTINCT CASE WHEN transaction_status = 'Standard Transaction' AND line_value > 0
                                     THEN invoice_no END) AS frequency_orders,
                 sum(CASE WHEN transaction_status IN ('Standard Transaction', 'Cancellation') THEN line_value ELSE 0 END)
                     AS monetary_net_value
          FROM mf GROUP BY 1) m
    JOIN d_customer c ON c.customer_key = m.customer_key AND c.is_identified = 1
    WHERE m.frequency_orders > 0
),
scores AS (
    SELECT *, CAST(r AS VARCHAR) || CAST(f AS VARCHAR) || CAST(mo AS VARCHAR) AS rfm_code FROM (
        SELECT *,
               CAST(least(5, floor(percent_rank() OVER (ORDER BY recency_days DESC) * 5) + 1) AS INTEGER) AS r,
               CAST(least(5, floor(percent_rank() OVER (ORDER BY frequency_orders) * 5) + 1) AS INTEGER) AS f,
               CAST(least(5, floor(percent_rank() OVER (ORDER BY monetary_net_value) * 5) + 1) AS INTEGER) AS mo
        FROM metrics)
),
rfm AS (
    SELECT customer_key, customer_id, customer_label, first_order_date, last_order_date, recency_days,
           frequency_orders, monetary_net_value, r AS recency_score, f AS frequency_score, mo AS monetary_score, rfm_code,
           CASE WHEN r >= 4 AND f >= 4 AND mo >= 4 THEN 'Champions'
                WHEN r <= 2 AND (f >= 4 OR mo >= 4) THEN 'At Risk'
                WHEN r >= 3 AND f >= 4 THEN 'Loyal Customers'
                WHEN r >= 4 AND frequency_orders = 1 THEN 'New Customers'
                WHEN r >= 3 AND f BETWEEN 2 AND 3 THEN 'Potential Loyalists'
                WHEN r <= 2 AND f <= 2 AND mo <= 3 THEN 'Hibernating'
                ELSE 'Regular Customers' END AS customer_segment
    FROM scores
),
osum AS (
    SELECT f.invoice_no, min(f.invoice_datetime) AS invoice_datetime, hour(min(f.invoice_datetime)) AS invoice_hour,
           f.date_key, f.customer_key, c.customer_id, c.customer_label, c.is_identified, f.country_key, k.country_name,
           k.is_domestic, f.transaction_status AS document_status, count(*) AS line_count,
           count(DISTINCT f.item_key) AS distinct_items,
           sum(CASE WHEN is_merchandise = 1 AND transaction_status = 'Standard Transaction' THEN line_value ELSE 0 END)
               AS gross_merchandise_sales,
           sum(CASE WHEN is_merchandise = 1 AND transaction_status = 'Cancellation' THEN line_value ELSE 0 END)
               AS merchandise_cancellation_impact,
           sum(CASE WHEN is_merchandise = 1 THEN line_value ELSE 0 END) AS net_merchandise_value,
           sum(CASE WHEN is_merchandise = 1 AND transaction_status = 'Standard Transaction' AND unit_price > 0
                    THEN quantity ELSE 0 END) AS paid_units,
           sum(CASE WHEN is_merchandise = 1 AND transaction_status = 'Standard Transaction' AND unit_price = 0
                    THEN quantity ELSE 0 END) AS zero_price_units,
           sum(CASE WHEN transaction_category = 'Shipping' THEN line_value ELSE 0 END) AS shipping_value,
           sum(CASE WHEN transaction_category = 'Discount' THEN line_value ELSE 0 END) AS discount_value,
           sum(CASE WHEN transaction_category = 'Gift Voucher' THEN line_value ELSE 0 END) AS gift_voucher_value,
           sum(CASE WHEN transaction_category NOT IN ('Merchandise', 'Shipping', 'Discount', 'Gift Voucher')
                    THEN line_value ELSE 0 END) AS operational_adjustment_value,
           sum(line_value) AS total_document_value
    FROM fi f JOIN d_customer c USING (customer_key) JOIN d_country k USING (country_key)
    GROUP BY f.invoice_no, f.date_key, f.customer_key, c.customer_id, c.customer_label, c.is_identified, f.country_key,
             k.country_name, k.is_domestic, f.transaction_status
),
std_orders AS (
    SELECT * FROM osum WHERE document_status = 'Standard Transaction' AND gross_merchandise_sales > 0
)
