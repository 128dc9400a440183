-- Reference rows of the wave_fieldwork_summary job.
WITH r AS (SELECT DISTINCT * FROM panel_waves),
t AS (
    SELECT wave, try_strptime(starttime, '%Y-%m-%d %H:%M:%S') AS st, try_strptime(endtime, '%Y-%m-%d %H:%M:%S') AS et FROM r
),
f AS (SELECT wave, MIN(st) AS first_start FROM t GROUP BY wave)
SELECT t.wave, COUNT(*) AS n_rows, MIN(f.first_start) AS first_start, MAX(t.st) AS last_start,
       COUNT(*) FILTER (WHERE t.et < t.st) AS n_negative,
       AVG(CASE WHEN date_diff('second', t.st, t.et) >= 0 THEN CAST(date_diff('second', t.st, t.et) AS DOUBLE) END) AS mean_duration_s,
       COUNT(*) FILTER (WHERE t.st > f.first_start + INTERVAL 28 DAY) AS n_late
FROM t JOIN f ON f.wave = t.wave GROUP BY t.wave
