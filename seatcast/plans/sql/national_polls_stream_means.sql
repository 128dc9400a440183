-- Reference rows of the national_polls_stream_means job.
WITH conformed AS (
    SELECT poll_id, CAST(Year AS INTEGER) AS period,
           CASE WHEN regexp_full_match(trim(Con), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(Con) AS DOUBLE) END AS con,
           Lab AS lab, LD AS ld, Green AS green, UKIP AS ukip, con_best_pm, lab_best_pm,
           CASE WHEN regexp_full_match(trim(ld_best_pm), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(ld_best_pm) AS DOUBLE) END AS ld_best_pm
    FROM national_polls
    WHERE (term = '10-15' AND Year = 2015) OR (term = '15-17' AND Year = 2017) OR (term = '17-19' AND Year = 2019) OR (term = '19-' AND Year = 2024)
),
poll_means AS (
    SELECT period, COUNT(*) AS n_polls, AVG(con) AS con, AVG(lab) AS lab, AVG(ld) AS ld, AVG(green) AS green, AVG(ukip) AS ukip,
           AVG(con_best_pm) AS con_best_pm, AVG(lab_best_pm) AS lab_best_pm, AVG(ld_best_pm) AS ld_best_pm
    FROM conformed GROUP BY period
)
SELECT * FROM poll_means
