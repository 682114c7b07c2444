-- Documents per weekday in each layer.
SELECT w.d AS day_of_week_number, strftime(DATE '2024-01-01' + CAST(w.d - 1 AS INTEGER), '%A') AS day_name,
       coalesce(s.n, 0) AS staging_documents, coalesce(c.n, 0) AS clean_documents, coalesce(f.n, 0) AS fact_documents
FROM (SELECT unnest(range(1, 8)) AS d) w
LEFT JOIN (SELECT isodow(invoice_datetime) AS d, count(DISTINCT invoice_no) AS n FROM typed
           WHERE invoice_datetime IS NOT NULL GROUP BY 1) s USING (d)
LEFT JOIN (SELECT isodow(invoice_datetime) AS d, count(DISTINCT invoice_no) AS n FROM prim
           WHERE invoice_datetime IS NOT NULL GROUP BY 1) c USING (d)
LEFT JOIN (SELECT dd.day_of_week_number AS d, count(DISTINCT invoice_no) AS n FROM fact JOIN d_date dd USING (date_key)
           GROUP BY 1) f USING (d)
