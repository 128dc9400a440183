-- Reference rows of the feature_standardize job.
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
stats AS (SELECT AVG(age_num) AS m_age_num, CASE WHEN stddev_pop(age_num) IS NULL OR stddev_pop(age_num) = 0 THEN 1.0 ELSE stddev_pop(age_num) END AS s_age_num, AVG(like_con) AS m_like_con, CASE WHEN stddev_pop(like_con) IS NULL OR stddev_pop(like_con) = 0 THEN 1.0 ELSE stddev_pop(like_con) END AS s_like_con, AVG(like_lab) AS m_like_lab, CASE WHEN stddev_pop(like_lab) IS NULL OR stddev_pop(like_lab) = 0 THEN 1.0 ELSE stddev_pop(like_lab) END AS s_like_lab, AVG(like_ld) AS m_like_ld, CASE WHEN stddev_pop(like_ld) IS NULL OR stddev_pop(like_ld) = 0 THEN 1.0 ELSE stddev_pop(like_ld) END AS s_like_ld, AVG(left_right) AS m_left_right, CASE WHEN stddev_pop(left_right) IS NULL OR stddev_pop(left_right) = 0 THEN 1.0 ELSE stddev_pop(left_right) END AS s_left_right, AVG(wt) AS m_wt, CASE WHEN stddev_pop(wt) IS NULL OR stddev_pop(wt) = 0 THEN 1.0 ELSE stddev_pop(wt) END AS s_wt FROM means WHERE period < 2024)
SELECT m.pcon_code, m.period, (m.age_num - COALESCE(s.m_age_num, 0.0)) / s.s_age_num AS age_num, (m.like_con - COALESCE(s.m_like_con, 0.0)) / s.s_like_con AS like_con, (m.like_lab - COALESCE(s.m_like_lab, 0.0)) / s.s_like_lab AS like_lab, (m.like_ld - COALESCE(s.m_like_ld, 0.0)) / s.s_like_ld AS like_ld, (m.left_right - COALESCE(s.m_left_right, 0.0)) / s.s_left_right AS left_right, (m.wt - COALESCE(s.m_wt, 0.0)) / s.s_wt AS wt FROM means m, stats s
