-- Document-level summary.
SELECT * FROM osum
