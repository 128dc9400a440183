-- Reference rows of the answer_factor_codes job.
WITH firsts AS (
    SELECT generalElectionVote AS answer, id, wave,
           ROW_NUMBER() OVER (PARTITION BY generalElectionVote ORDER BY id, wave) AS rn
    FROM panel_waves WHERE generalElectionVote IS NOT NULL
),
coded AS (
    SELECT answer, CAST(ROW_NUMBER() OVER (ORDER BY id, wave, answer) - 1 AS INTEGER) AS code FROM firsts WHERE rn = 1
),
counts AS (SELECT generalElectionVote AS answer, COUNT(*) AS n_rows FROM panel_waves GROUP BY generalElectionVote)
SELECT c.answer, COALESCE(k.code, -1) AS code, c.n_rows FROM counts c LEFT JOIN coded k ON k.answer = c.answer
