-- Reference rows of the panel_attrition job.
WITH firsts AS (
    SELECT id, pcon_code AS code, MIN(wave) AS first_wave FROM panel_waves
    WHERE pcon_code <> '' GROUP BY id, pcon_code
),
seats AS (
    SELECT id, code AS pcon_code FROM firsts
    QUALIFY ROW_NUMBER() OVER (PARTITION BY id ORDER BY first_wave DESC, code DESC) = 1
),
spans AS (SELECT id, MIN(wave) AS a, MAX(wave) AS b FROM panel_waves GROUP BY id),
waves AS (SELECT DISTINCT wave FROM panel_waves WHERE wave IS NOT NULL),
counts AS (
    SELECT pcon_code, wave, COUNT(*) FILTER (wave BETWEEN a AND b) AS n_panel,
           COUNT(*) FILTER (wave = a) AS n_joined, COUNT(*) FILTER (wave = b) AS n_lost
    FROM seats JOIN spans ON seats.id = spans.id CROSS JOIN waves GROUP BY pcon_code, wave
)
SELECT pcon_code, wave, n_panel, n_joined,
       CASE WHEN wave < (SELECT MAX(wave) FROM waves) THEN n_lost END AS n_lost,
       LEAD(n_panel) OVER (PARTITION BY pcon_code ORDER BY wave) < n_panel AS shrinks
FROM counts
