-- Answers to customer look-up requests.
SELECT l.lookup_id, l.cid AS customer_id, CASE WHEN c.customer_id IS NOT NULL THEN 1 ELSE 0 END AS found,
       r.customer_segment, r.rfm_code, r.frequency_orders, r.monetary_net_value, coalesce(o.documents, 0) AS documents,
       o.total_document_value
FROM (SELECT lookup_id, CASE WHEN regexp_full_match(trim(customer_id_raw), '[0-9]+')
                             THEN try_cast(trim(customer_id_raw) AS BIGINT) END AS cid FROM customer_lookups) l
LEFT JOIN (SELECT customer_id FROM d_customer WHERE is_identified = 1) c ON c.customer_id = l.cid
LEFT JOIN rfm r ON r.customer_id = l.cid
LEFT JOIN (SELECT customer_id, count(DISTINCT invoice_no) AS documents, sum(total_document_value) AS total_document_value
           FROM osum WHERE customer_id IS NOT NULL GROUP BY 1) o ON o.customer_id = l.cid
