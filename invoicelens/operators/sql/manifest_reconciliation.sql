-- Extract files against their manifests.
WITH loads AS (SELECT source_file, loaded_at, count(*) AS n FROM retail_lines GROUP BY 1, 2),
latest AS (SELECT source_file, arg_max(n, loaded_at) + 1 AS loaded_lines FROM loads GROUP BY 1),
man AS (SELECT source_file, count(*) AS manifests,
               arg_max(declared_lines, (delivered_at, delivery_id)) FILTER (WHERE declared_lines IS NOT NULL)
                   AS declared_lines
        FROM load_manifest GROUP BY 1)
SELECT coalesce(l.source_file, m.source_file) AS source_file, coalesce(m.manifests, 0) AS manifests, m.declared_lines,
       l.loaded_lines,
       CASE WHEN m.declared_lines IS NULL THEN 'NO_MANIFEST' WHEN l.loaded_lines IS NULL THEN 'NOT_LOADED'
            WHEN m.declared_lines = l.loaded_lines THEN 'PASS' ELSE 'FAIL' END AS status
FROM latest l FULL JOIN man m ON l.source_file = m.source_file
