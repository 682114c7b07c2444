-- Counts that validate the customer dimension.
SELECT count(*) AS total_customer_members, count(DISTINCT customer_id) AS identified_customers,
       count(*) FILTER (WHERE is_identified = 1) AS identified_customer_members,
       count(*) FILTER (WHERE is_identified = 0) AS unidentified_customer_members,
       count(*) FILTER (WHERE customer_id IS NULL) AS null_customer_ids
FROM d_customer
