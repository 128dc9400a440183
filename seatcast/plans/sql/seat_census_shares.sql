-- Reference rows of the seat_census_shares job.
WITH long AS (
    SELECT pcon_code, 'qualification' AS dimension, qualification_code AS code, qualification AS label, Observation AS obs FROM census_cells
    UNION ALL SELECT pcon_code, 'sex', sex_code, sex, Observation FROM census_cells
    UNION ALL SELECT pcon_code, 'deprivation', deprivation_code, deprivation, Observation FROM census_cells
    UNION ALL SELECT pcon_code, 'age', age_code, age, Observation FROM census_cells
),
counts AS (SELECT pcon_code, dimension, code, MAX(label) AS label, SUM(obs) AS n FROM long GROUP BY pcon_code, dimension, code),
totals AS (SELECT pcon_code, SUM(Observation) AS total FROM census_cells GROUP BY pcon_code)
SELECT c.pcon_code, c.dimension, c.code, c.label, c.n, CASE WHEN t.total = 0 THEN NULL ELSE c.n / t.total END AS share
FROM counts c JOIN totals t ON t.pcon_code = c.pcon_code
