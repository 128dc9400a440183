-- Reference rows of the panel_checkpoint_resume job.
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
totals AS (SELECT pcon_code, period, COUNT(*) AS total FROM sp GROUP BY pcon_code, period),
pairs AS (
    SELECT pcon_code, period, 'generalElectionVote' AS question, CAST(generalElectionVote AS VARCHAR) AS answer FROM sp
    UNION ALL
    SELECT pcon_code, period, 'partyId' AS question, CAST(partyId AS VARCHAR) AS answer FROM sp
    UNION ALL
    SELECT pcon_code, period, 'likeCon' AS question, CAST(likeCon AS VARCHAR) AS answer FROM sp
    UNION ALL
    SELECT pcon_code, period, 'likeLab' AS question, CAST(likeLab AS VARCHAR) AS answer FROM sp
    UNION ALL
    SELECT pcon_code, period, 'likeLD' AS question, CAST(likeLD AS VARCHAR) AS answer FROM sp
    UNION ALL
    SELECT pcon_code, period, 'leftRight' AS question, CAST(leftRight AS VARCHAR) AS answer FROM sp
    UNION ALL
    SELECT pcon_code, period, 'turnoutUKGeneral' AS question, CAST(turnoutUKGeneral AS VARCHAR) AS answer FROM sp
    UNION ALL
    SELECT pcon_code, period, 'p_socgrade' AS question, CAST(p_socgrade AS VARCHAR) AS answer FROM sp
    UNION ALL
    SELECT pcon_code, period, 'p_edlevel' AS question, CAST(p_edlevel AS VARCHAR) AS answer FROM sp
    UNION ALL
    SELECT pcon_code, period, 'euRefVote' AS question, CAST(euRefVote AS VARCHAR) AS answer FROM sp
    UNION ALL
    SELECT pcon_code, period, 'gender' AS question, CAST(gender AS VARCHAR) AS answer FROM sp
    UNION ALL
    SELECT pcon_code, period, 'country' AS question, CAST(country AS VARCHAR) AS answer FROM sp
    UNION ALL
    SELECT pcon_code, period, 'gor' AS question, CAST(gor AS VARCHAR) AS answer FROM sp
),
shares AS (
    SELECT p.pcon_code, p.period, p.question, p.answer, COUNT(*) AS n, COUNT(*) / MAX(t.total) AS share
    FROM pairs p JOIN totals t ON t.pcon_code = p.pcon_code AND t.period = p.period
    WHERE p.answer IS NOT NULL
    GROUP BY p.pcon_code, p.period, p.question, p.answer
)
SELECT * FROM shares
