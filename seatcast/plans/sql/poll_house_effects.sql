-- Reference rows of the poll_house_effects job.
WITH polls AS (
    SELECT pollster, term, TRY_CAST(fieldwork_end AS DATE) AS day,
           CASE WHEN regexp_full_match(trim(Con), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(Con) AS DOUBLE) END AS con,
           Lab AS lab, LD AS ld, Green AS green, UKIP AS ukip
    FROM national_polls WHERE regexp_full_match(fieldwork_end, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
),
long AS (
    SELECT pollster, term, day, 'con' AS measure, con AS value FROM polls
    UNION ALL SELECT pollster, term, day, 'lab', lab FROM polls
    UNION ALL SELECT pollster, term, day, 'ld', ld FROM polls
    UNION ALL SELECT pollster, term, day, 'green', green FROM polls
    UNION ALL SELECT pollster, term, day, 'ukip', ukip FROM polls
),
rolled AS (
    SELECT *, AVG(value) OVER (PARTITION BY term, measure ORDER BY day
                               RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW) AS mean
    FROM long WHERE day IS NOT NULL AND value IS NOT NULL
)
SELECT pollster, measure, COUNT(*) AS n_polls, AVG(value - mean) AS house_effect
FROM rolled GROUP BY pollster, measure
