-- Calendar span check.
SELECT count(*) AS total_dates, count(DISTINCT full_date) AS distinct_dates, min(full_date) AS first_date,
       max(full_date) AS last_date, CAST(date_diff('day', min(full_date), max(full_date)) + 1 AS INTEGER) AS expected_dates
FROM d_date
