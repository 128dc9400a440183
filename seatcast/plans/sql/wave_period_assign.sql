-- Reference rows of the wave_period_assign job.
SELECT DISTINCT id, wave, period FROM (SELECT id, wave, CASE WHEN wave > 4 AND wave <= 5 THEN 2015 WHEN wave > 11 AND wave <= 12 THEN 2017 WHEN wave > 16 AND wave <= 17 THEN 2019 WHEN wave > 24 THEN 2024 END AS period FROM panel_waves) t
WHERE period IS NOT NULL
