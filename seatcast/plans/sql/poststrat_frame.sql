-- Reference rows of the poststrat_frame job.
WITH recoded AS (
    SELECT pcon_code, sex AS gender, CASE WHEN qualification_code = 4 THEN 'ABC1' ELSE 'C2DE' END AS social_grade,
           CASE age_code WHEN 2 THEN '18-24' WHEN 3 THEN '25-49' WHEN 4 THEN '25-49' WHEN 5 THEN '50-64' WHEN 6 THEN '65+' END AS age_band,
           Observation
    FROM census_cells
),
cells AS (
    SELECT pcon_code, gender, social_grade, age_band, SUM(Observation) AS n FROM recoded WHERE age_band IS NOT NULL
    GROUP BY pcon_code, gender, social_grade, age_band
),
totals AS (SELECT pcon_code, SUM(n) AS total FROM cells GROUP BY pcon_code)
SELECT c.pcon_code, c.gender, c.social_grade, c.age_band, c.n, t.total, CASE WHEN t.total = 0 THEN NULL ELSE c.n / t.total END AS proportion
FROM cells c JOIN totals t ON t.pcon_code = c.pcon_code
