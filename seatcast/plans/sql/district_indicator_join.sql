-- Reference rows of the district_indicator_join job.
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
),
pairs_first AS (
    SELECT pcon_code_imputed, msoa11_imputed, MIN(id) AS first_id FROM locs
    WHERE pcon_code_imputed IS NOT NULL AND msoa11_imputed IS NOT NULL
    GROUP BY pcon_code_imputed, msoa11_imputed
),
link AS (
    SELECT pcon_code_imputed AS pcon_code, arg_max(msoa11_imputed, first_id) AS msoa11 FROM pairs_first GROUP BY pcon_code_imputed
),
area AS (
    SELECT MSOA11CD, arg_max(MSOA21CD, ObjectId) AS msoa21cd, arg_max(LAD22CD, ObjectId) AS lad22cd FROM msoa_changes GROUP BY MSOA11CD
),
geo AS (
    SELECT l.pcon_code, l.msoa11, a.msoa21cd, a.lad22cd, s.PCON25CD AS pcon25cd
    FROM link l LEFT JOIN area a ON a.MSOA11CD = l.msoa11 LEFT JOIN msoa_seats s ON s.MSOA21CD = a.msoa21cd
),
ind AS (
    SELECT area_code, CASE year WHEN 2015 THEN 2015 WHEN 2017 THEN 2017 WHEN 2019 THEN 2019 WHEN 2023 THEN 2024 END AS period,
           AVG(value) AS inactivity, COUNT(value) AS n_rows
    FROM district_indicator WHERE year IN (2015, 2017, 2019, 2023) GROUP BY area_code, period
),
periods AS (SELECT * FROM (VALUES (2015), (2017), (2019), (2024)) v(period))
SELECT g.pcon_code, p.period, g.lad22cd, i.inactivity
FROM geo g CROSS JOIN periods p LEFT JOIN ind i ON i.area_code = g.lad22cd AND i.period = p.period
