-- Reference rows of the age_to_number job.
SELECT age, CASE WHEN age = '85+' THEN 86.0 WHEN age = 'Under 18' THEN 17.0 WHEN regexp_full_match(age, '[0-9]+') THEN CAST(age AS DOUBLE) END AS age_num, COUNT(*) AS n_rows
FROM panel_waves GROUP BY age
