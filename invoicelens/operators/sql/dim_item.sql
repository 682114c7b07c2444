-- Item dimension.
SELECT item_key, stock_code, item_description, transaction_category, is_merchandise FROM d_item
