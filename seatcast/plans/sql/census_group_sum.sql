-- Reference rows of the census_group_sum job.
SELECT pcon_code, sex_code, age_code, SUM(Observation) AS n FROM census_cells GROUP BY pcon_code, sex_code, age_code
