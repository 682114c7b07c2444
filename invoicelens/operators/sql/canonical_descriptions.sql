-- Canonical description per merchandise code.
SELECT stock_code, canonical_description, description_rows, last_used_at FROM canon
