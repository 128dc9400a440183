-- Reference rows of the pairwise_joint job.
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
g AS (
    SELECT workbook, date, grp, proportion_weighted AS p, con AS v FROM crosstab
    WHERE grp IN ('Male', 'Female', 'ABC1', 'C2DE', '18_24', '25_49', '50_64', '65+')
)
SELECT a.workbook, a.date, a.grp AS demographic_1, b.grp AS demographic_2, a.p * b.p AS joint_proportion,
       CASE WHEN a.p + b.p = 0 THEN NULL ELSE (a.p * a.v + b.p * b.v) / (a.p + b.p) END AS joint_vote_intention
FROM g a JOIN g b ON a.workbook = b.workbook AND a.date = b.date AND a.grp <> b.grp
