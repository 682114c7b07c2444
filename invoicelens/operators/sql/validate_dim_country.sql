-- Counts that validate the country dimension.
SELECT count(*) AS total_countries, count(DISTINCT lower(strip_accents(source_country))) AS distinct_source_countries,
       count(*) FILTER (WHERE is_domestic = 1) AS domestic_country_members,
       count(*) FILTER (WHERE is_domestic = 0) AS international_country_members
FROM d_country
