-- Clean rows split into primary records and duplicate candidates.
SELECT count(*) AS total_rows, count(*) FILTER (WHERE duplicate_rank = 1) AS primary_records,
       count(*) FILTER (WHERE duplicate_rank > 1) AS duplicate_candidate_rows
FROM clean
