-- Reference rows of the poll_sheet_inventory job.
WITH cells AS (SELECT DISTINCT workbook, sheet, row_no, col_no, value FROM poll_cells),
summary AS (
    SELECT workbook, sheet,
           COUNT(*) FILTER (WHERE row_no = 0 AND col_no >= 1) AS n_dates,
           MIN(CASE WHEN row_no = 0 AND col_no >= 1 THEN CAST(try_strptime(value, '%Y-%m-%d') AS DATE) END) AS first_date,
           MAX(CASE WHEN row_no = 0 AND col_no >= 1 THEN CAST(try_strptime(value, '%Y-%m-%d') AS DATE) END) AS last_date,
           COUNT(*) FILTER (WHERE row_no >= 1 AND col_no = 0 AND value IS NOT NULL AND value <> '') AS n_measures,
           COUNT(*) FILTER (WHERE row_no >= 1 AND col_no >= 1 AND (value IS NULL OR NOT regexp_full_match(value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))) AS n_bad
    FROM cells GROUP BY workbook, sheet
),
dates AS (
    SELECT DISTINCT workbook, sheet, CAST(try_strptime(value, '%Y-%m-%d') AS DATE) AS date FROM cells
    WHERE row_no = 0 AND col_no >= 1 AND try_strptime(value, '%Y-%m-%d') IS NOT NULL
),
all_dates AS (SELECT workbook, date FROM dates WHERE sheet = 'All adults'),
missing AS (
    SELECT s.workbook, s.sheet, COUNT(a.date) AS n_missing
    FROM (SELECT DISTINCT workbook, sheet FROM cells) s
    JOIN all_dates a ON a.workbook = s.workbook
    WHERE NOT EXISTS (SELECT 1 FROM dates d WHERE d.workbook = s.workbook AND d.sheet = s.sheet AND d.date = a.date)
    GROUP BY s.workbook, s.sheet
)
SELECT s.workbook, s.sheet, s.n_dates, s.first_date, s.last_date, s.n_measures, s.n_bad, COALESCE(m.n_missing, 0) AS n_missing_dates
FROM summary s LEFT JOIN missing m ON m.workbook = s.workbook AND m.sheet = s.sheet
