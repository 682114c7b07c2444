-- RFM scores.
SELECT customer_key, customer_id, customer_label, recency_days, frequency_orders, monetary_net_value,
       r AS recency_score, f AS frequency_score, mo AS monetary_score, rfm_code
FROM scores
