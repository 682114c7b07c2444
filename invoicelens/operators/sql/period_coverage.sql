-- Months of the calendar labelled Partial or Complete.
SELECT year_month_label, count(*) AS days_in_data,
       CASE WHEN min(full_date) = date_trunc('month', min(full_date)) AND max(full_date) = last_day(max(full_date))
            THEN 'Complete' ELSE 'Partial' END AS period_coverage
FROM d_date GROUP BY 1
