-- Reference rows of the census_seat_profile job.
WITH agg AS (
    SELECT pcon_code, SUM(Observation) AS total,
           SUM(CASE WHEN sex = 'Male' THEN Observation ELSE 0 END) AS m,
           SUM(CASE WHEN sex = 'Female' THEN Observation ELSE 0 END) AS f,
           SUM(CASE WHEN qualification_code = 5 THEN Observation ELSE 0 END) AS abc1,
           SUM(CASE WHEN qualification_code IN (-8, 0, 1, 2, 4, 6) THEN Observation ELSE 0 END) AS c2de,
           SUM(CASE WHEN age_code = 2 THEN Observation ELSE 0 END) AS a1,
           SUM(CASE WHEN age_code IN (3, 4) THEN Observation ELSE 0 END) AS a2,
           SUM(CASE WHEN age_code = 5 THEN Observation ELSE 0 END) AS a3,
           SUM(CASE WHEN age_code = 6 THEN Observation ELSE 0 END) AS a4
    FROM census_cells GROUP BY pcon_code
)
SELECT pcon_code, total, m / total AS male, f / total AS female, abc1 / total AS abc1, c2de / total AS c2de,
       a1 / total AS age_18_24, a2 / total AS age_25_49, a3 / total AS age_50_64, a4 / total AS age_65_plus
FROM agg WHERE total > 0
