-- Country dimension.
SELECT country_key, source_country, country_name, is_domestic FROM d_country
