-- Rows and value per layer.
SELECT 'staging' AS layer, count(*) AS layer_rows, sum(quantity * unit_price) AS layer_value,
       (SELECT count(*) FROM clean WHERE duplicate_rank > 1) AS flagged_duplicates FROM typed
UNION ALL SELECT 'clean', count(*), sum(line_value), NULL FROM prim
UNION ALL SELECT 'fact', count(*), sum(line_value), NULL FROM fact
