-- Distinct merchandise products in the fact.
SELECT count(DISTINCT item_key) AS active_products FROM mf
