-- Reference rows of the seat_poll_fanout job.
WITH dist AS (SELECT DISTINCT * FROM panel_waves),
codes AS (
    SELECT id, wave, 'pcon' AS field, NULLIF(pcon_code, '') AS code FROM dist
    UNION ALL
    SELECT id, wave, 'msoa' AS field, NULLIF(msoa11, '') AS code FROM dist
),
firsts AS (
    SELECT id, field, code, MIN(wave) AS first_wave FROM codes WHERE code IS NOT NULL GROUP BY id, field, code
),
ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY id, field ORDER BY first_wave DESC, code DESC) AS rn FROM firsts
),
ids AS (SELECT DISTINCT id FROM dist),
locs AS (
    SELECT ids.id, p.code AS pcon_code_imputed, m.code AS msoa11_imputed
    FROM ids
    LEFT JOIN ranked p ON p.id = ids.id AND p.field = 'pcon' AND p.rn = 1
    LEFT JOIN ranked m ON m.id = ids.id AND m.field = 'msoa' AND m.rn = 1
),
seat_rows AS (
    SELECT d.* EXCLUDE (pcon_code), l.pcon_code_imputed AS pcon_code, CASE WHEN wave > 4 AND wave <= 5 THEN 2015 WHEN wave > 11 AND wave <= 12 THEN 2017 WHEN wave > 16 AND wave <= 17 THEN 2019 WHEN wave > 24 THEN 2024 END AS period
    FROM dist d JOIN locs l ON l.id = d.id
),
sp AS (SELECT * FROM seat_rows WHERE pcon_code IS NOT NULL AND period IS NOT NULL),
means AS (
    SELECT pcon_code, period, COUNT(*) AS n_rows,
           AVG(CASE WHEN age = '85+' THEN 86.0 WHEN age = 'Under 18' THEN 17.0 WHEN regexp_full_match(age, '[0-9]+') THEN CAST(age AS DOUBLE) END) AS age_num,
           AVG(CASE WHEN regexp_full_match(likeCon, '([0-9]|10)') THEN CAST(likeCon AS DOUBLE) END) AS like_con,
           AVG(CASE WHEN regexp_full_match(likeLab, '([0-9]|10)') THEN CAST(likeLab AS DOUBLE) END) AS like_lab,
           AVG(CASE WHEN regexp_full_match(likeLD, '([0-9]|10)') THEN CAST(likeLD AS DOUBLE) END) AS like_ld,
           AVG(CASE WHEN leftRight = 'Left' THEN 0.0 WHEN leftRight = 'Right' THEN 10.0 WHEN regexp_full_match(leftRight, '[0-9]+') THEN CAST(leftRight AS DOUBLE) END) AS left_right,
           AVG(wt) AS wt
    FROM sp GROUP BY pcon_code, period
),
conformed AS (
    SELECT poll_id, CAST(Year AS INTEGER) AS period,
           CASE WHEN regexp_full_match(trim(Con), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(Con) AS DOUBLE) END AS con,
           Lab AS lab, LD AS ld, Green AS green, UKIP AS ukip, con_best_pm, lab_best_pm,
           CASE WHEN regexp_full_match(trim(ld_best_pm), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(ld_best_pm) AS DOUBLE) END AS ld_best_pm
    FROM national_polls
    WHERE (term = '10-15' AND Year = 2015) OR (term = '15-17' AND Year = 2017) OR (term = '17-19' AND Year = 2019) OR (term = '19-' AND Year = 2024)
)
SELECT m.pcon_code, m.period, c.poll_id, c.con, c.lab
FROM means m LEFT JOIN conformed c ON c.period = m.period
