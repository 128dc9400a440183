-- Reference rows of the panel_vote_flow job.
WITH timed AS (
    SELECT id, wave, generalElectionVote AS vote, TRY_STRPTIME(starttime, '%Y-%m-%d %H:%M:%S') AS st,
           TRY_STRPTIME(endtime, '%Y-%m-%d %H:%M:%S') AS et
    FROM panel_waves
    WHERE (starttime IS NULL OR TRY_STRPTIME(starttime, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
      AND (endtime IS NULL OR TRY_STRPTIME(endtime, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
),
clean AS (
    SELECT * FROM timed QUALIFY ROW_NUMBER() OVER (
        PARTITION BY id, wave ORDER BY et DESC NULLS LAST, st DESC NULLS LAST, vote DESC NULLS LAST) = 1
),
periods AS (
    SELECT id, wave, vote, CASE wave WHEN 5 THEN 2015 WHEN 12 THEN 2017 WHEN 17 THEN 2019 ELSE 2024 END AS period
    FROM clean WHERE wave IN (5, 12, 17) OR wave > 24
),
latest AS (
    SELECT * FROM periods QUALIFY ROW_NUMBER() OVER (PARTITION BY id, period ORDER BY wave DESC) = 1
),
flows AS (
    SELECT a.period AS from_period, b.period AS to_period, a.vote AS from_vote, b.vote AS to_vote, COUNT(*) AS n
    FROM latest a JOIN latest b ON a.id = b.id
     AND (a.period, b.period) IN ((2015, 2017), (2017, 2019), (2019, 2024))
    GROUP BY ALL
)
SELECT *, n / SUM(n) OVER (PARTITION BY from_period, from_vote) AS share FROM flows
