-- Rows of the latest load of each extract file.
SELECT r.* FROM retail_lines r
JOIN (SELECT source_file, max(loaded_at) AS loaded_at FROM retail_lines GROUP BY 1) l
  ON r.source_file = l.source_file AND r.loaded_at = l.loaded_at
