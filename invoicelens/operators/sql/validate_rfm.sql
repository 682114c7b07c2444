-- Counts, score ranges and value of the RFM view.
SELECT count(*) AS rfm_customers, count(DISTINCT customer_key) AS distinct_customer_keys,
       count(DISTINCT customer_id) AS distinct_customer_ids, count(DISTINCT customer_segment) AS customer_segments,
       min(recency_score) AS min_recency_score, max(recency_score) AS max_recency_score,
       min(frequency_score) AS min_frequency_score, max(frequency_score) AS max_frequency_score,
       min(monetary_score) AS min_monetary_score, max(monetary_score) AS max_monetary_score,
       sum(monetary_net_value) AS rfm_net_value
FROM rfm
