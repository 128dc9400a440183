-- Reference rows of the census_share_of_seat job.
WITH totals AS (SELECT pcon_code, SUM(Observation) AS seat_total FROM census_cells GROUP BY pcon_code)
SELECT c.pcon_code, c.qualification_code, c.sex_code, c.deprivation_code, c.age_code, c.Observation AS n, t.seat_total,
       CASE WHEN t.seat_total = 0 THEN NULL ELSE c.Observation / t.seat_total END AS share
FROM census_cells c JOIN totals t ON t.pcon_code = c.pcon_code
