-- Counts that validate the item dimension.
SELECT count(*) AS total_items, count(DISTINCT stock_code) AS distinct_stock_codes,
       count(*) FILTER (WHERE is_merchandise = 1) AS merchandise_items,
       count(*) FILTER (WHERE is_merchandise = 0) AS non_merchandise_items,
       count(*) FILTER (WHERE starts_with(item_description, 'Unknown Product [')) AS unknown_product_descriptions,
       count(*) FILTER (WHERE coalesce(trim(item_description), '') = '') AS missing_item_descriptions
FROM d_item
