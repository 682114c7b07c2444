-- Per identified customer metrics.
SELECT * FROM metrics
