-- Reference rows of the district_indicator_load job.
WITH ind AS (
    SELECT area_code, CASE year WHEN 2015 THEN 2015 WHEN 2017 THEN 2017 WHEN 2019 THEN 2019 WHEN 2023 THEN 2024 END AS period,
           AVG(value) AS inactivity, COUNT(value) AS n_rows
    FROM district_indicator WHERE year IN (2015, 2017, 2019, 2023) GROUP BY area_code, period
)
SELECT * FROM ind
