-- Reference rows of the poll_margin_raking job.
WITH cells AS (SELECT DISTINCT workbook, sheet, row_no, col_no, value FROM poll_cells),
hdr AS (SELECT workbook, sheet, col_no, MAX(value) AS v FROM cells WHERE row_no = 0 GROUP BY workbook, sheet, col_no),
mea AS (SELECT workbook, sheet, row_no, MAX(value) AS m FROM cells WHERE col_no = 0 GROUP BY workbook, sheet, row_no),
located AS (
    SELECT c.workbook, c.sheet, c.row_no, c.col_no, c.value, CAST(try_strptime(h.v, '%Y-%m-%d') AS DATE) AS date, m.m AS measure
    FROM cells c
    LEFT JOIN hdr h ON h.workbook = c.workbook AND h.sheet = c.sheet AND h.col_no = c.col_no
    LEFT JOIN mea m ON m.workbook = c.workbook AND m.sheet = c.sheet AND m.row_no = c.row_no
    WHERE c.col_no >= 1
),
per_sheet AS (
    SELECT workbook, sheet, date,
           MAX(CASE WHEN row_no >= 1 AND measure = 'Con' AND regexp_full_match(value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(value AS DOUBLE) END) AS con,
           MAX(CASE WHEN row_no >= 1 AND measure = 'Lab' AND regexp_full_match(value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(value AS DOUBLE) END) AS lab,
           MAX(CASE WHEN row_no >= 1 AND measure = 'Lib Dem' AND regexp_full_match(value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(value AS DOUBLE) END) AS lib_dem,
           MAX(CASE WHEN row_no >= 1 AND measure = 'SNP' AND regexp_full_match(value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(value AS DOUBLE) END) AS snp,
           MAX(CASE WHEN row_no >= 1 AND measure = 'Plaid Cymru' AND regexp_full_match(value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(value AS DOUBLE) END) AS plaid_cymru,
           MAX(CASE WHEN row_no >= 1 AND measure = 'Reform UK' AND regexp_full_match(value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(value AS DOUBLE) END) AS reform_uk,
           MAX(CASE WHEN row_no >= 1 AND measure = 'Green' AND regexp_full_match(value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(value AS DOUBLE) END) AS green,
           MAX(CASE WHEN row_no >= 1 AND measure = 'Other' AND regexp_full_match(value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(value AS DOUBLE) END) AS other,
           MAX(CASE WHEN row_no >= 1 AND measure = 'Unweighted base' AND regexp_full_match(value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(value AS DOUBLE) END) AS unweighted_base,
           MAX(CASE WHEN row_no >= 1 AND measure = 'Base' AND regexp_full_match(value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(value AS DOUBLE) END) AS base
    FROM located WHERE date IS NOT NULL GROUP BY workbook, sheet, date
),
all_adults AS (
    SELECT workbook, date, con AS con_all, lab AS lab_all, unweighted_base AS all_unweighted_base, base AS all_base
    FROM per_sheet WHERE sheet = 'All adults'
),
crosstab AS (
    SELECT p.workbook, p.date, replace(p.sheet, '-', '_') AS grp,
           p.con, p.lab, p.lib_dem, p.snp, p.plaid_cymru, p.reform_uk, p.green, p.other, p.unweighted_base, p.base,
           a.con_all, a.lab_all, a.all_unweighted_base, a.all_base,
           CASE WHEN a.all_unweighted_base = 0 THEN NULL ELSE p.unweighted_base / a.all_unweighted_base END AS proportion_unweighted,
           CASE WHEN a.all_base = 0 THEN NULL ELSE p.base / a.all_base END AS proportion_weighted
    FROM per_sheet p LEFT JOIN all_adults a ON a.workbook = p.workbook AND a.date = p.date
    WHERE p.sheet <> 'All adults'
),
margins AS (
    SELECT workbook, date,
           MAX(CASE WHEN grp = 'Male' THEN proportion_weighted END) AS p_male,
           MAX(CASE WHEN grp = 'Female' THEN proportion_weighted END) AS p_female,
           MAX(CASE WHEN grp = 'ABC1' THEN proportion_weighted END) AS p_abc1,
           MAX(CASE WHEN grp = 'C2DE' THEN proportion_weighted END) AS p_c2de,
           MAX(CASE WHEN grp = '18_24' THEN proportion_weighted END) AS p_18_24,
           MAX(CASE WHEN grp = '25_49' THEN proportion_weighted END) AS p_25_49,
           MAX(CASE WHEN grp = '50_64' THEN proportion_weighted END) AS p_50_64,
           MAX(CASE WHEN grp = '65+' THEN proportion_weighted END) AS p_65_plus,
           MAX(CASE WHEN grp = 'Remain' THEN proportion_weighted END) AS p_remain,
           MAX(CASE WHEN grp = 'Leave' THEN proportion_weighted END) AS p_leave,
           MAX(con_all) AS con_all
    FROM crosstab GROUP BY workbook, date
),
qual AS (
    SELECT * FROM margins
    WHERE p_male IS NOT NULL AND p_female IS NOT NULL AND p_abc1 IS NOT NULL AND p_c2de IS NOT NULL
      AND p_18_24 IS NOT NULL AND p_25_49 IS NOT NULL AND p_50_64 IS NOT NULL AND p_65_plus IS NOT NULL
      AND p_male + p_female > 0 AND p_abc1 + p_c2de > 0 AND p_18_24 + p_25_49 + p_50_64 + p_65_plus > 0
),
grid AS (
    SELECT * FROM (VALUES ('Male', 'p_male'), ('Female', 'p_female')) g(gender, gc),
                  (VALUES ('ABC1', 'p_abc1'), ('C2DE', 'p_c2de')) c(social_grade, cc),
                  (VALUES ('18_24', 'p_18_24'), ('25_49', 'p_25_49'), ('50_64', 'p_50_64'), ('65+', 'p_65_plus')) a(age_band, ac)
),
raked AS (
    SELECT q.workbook, q.date, grid.gender, grid.social_grade, grid.age_band,
           (CASE grid.gc WHEN 'p_male' THEN q.p_male ELSE q.p_female END)
         * (CASE grid.cc WHEN 'p_abc1' THEN q.p_abc1 ELSE q.p_c2de END)
         * (CASE grid.ac WHEN 'p_18_24' THEN q.p_18_24 WHEN 'p_25_49' THEN q.p_25_49 WHEN 'p_50_64' THEN q.p_50_64 ELSE q.p_65_plus END)
         / ((q.p_male + q.p_female) * (q.p_abc1 + q.p_c2de)) AS p,
           greatest(greatest(abs(q.p_male), abs(q.p_female)) * abs((q.p_18_24 + q.p_25_49 + q.p_50_64 + q.p_65_plus) / (q.p_male + q.p_female) - 1),
                    greatest(abs(q.p_abc1), abs(q.p_c2de)) * abs((q.p_18_24 + q.p_25_49 + q.p_50_64 + q.p_65_plus) / (q.p_abc1 + q.p_c2de) - 1)) AS err
    FROM qual q, grid
)
SELECT workbook, gender, social_grade, age_band, AVG(p) AS p, COUNT(*) AS n_dates
FROM raked GROUP BY workbook, gender, social_grade, age_band
