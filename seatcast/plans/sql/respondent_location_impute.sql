-- Reference rows of the respondent_location_impute job.
WITH codes AS (
    SELECT id, wave, 'pcon' AS field, NULLIF(pcon_code, '') AS code FROM panel_waves
    UNION ALL
    SELECT id, wave, 'msoa' AS field, NULLIF(msoa11, '') AS code FROM panel_waves
),
firsts AS (
    SELECT id, field, code, MIN(wave) AS first_wave FROM codes WHERE code IS NOT NULL GROUP BY id, field, code
),
ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY id, field ORDER BY first_wave DESC, code DESC) AS rn FROM firsts
),
ids AS (SELECT DISTINCT id FROM panel_waves),
locs AS (
    SELECT ids.id, p.code AS pcon_code_imputed, m.code AS msoa11_imputed
    FROM ids
    LEFT JOIN ranked p ON p.id = ids.id AND p.field = 'pcon' AND p.rn = 1
    LEFT JOIN ranked m ON m.id = ids.id AND m.field = 'msoa' AND m.rn = 1
)
SELECT id, pcon_code_imputed, msoa11_imputed FROM locs
