WITH answers AS (
    SELECT id, name, value
    FROM (SELECT id, COLUMNS('W[0-9]+$')::VARCHAR FROM panel_wide)
    UNPIVOT (value FOR name IN (COLUMNS(* EXCLUDE id)))
), entries AS (
    SELECT id, min(regexp_extract(name, 'W([0-9]+)$', 1)::INT) AS entry_wave
    FROM answers
    GROUP BY id
)
-- The table's wave columns stand in the order of the waves.
SELECT w.id, e.entry_wave,
       coalesce(*COLUMNS('^likeConW[0-9]+$')) AS likeCon,
       coalesce(*COLUMNS('^likeLabW[0-9]+$')) AS likeLab,
       (SELECT a.value FROM answers a WHERE a.id = w.id AND a.name LIKE 'ageW%'
        ORDER BY regexp_extract(a.name, 'W([0-9]+)$', 1)::INT LIMIT 1) AS age,
       coalesce(*COLUMNS('^partyIdW[0-9]+$')) AS partyId,
       coalesce(*COLUMNS('^euRefVoteW[0-9]+$')) AS euRefVote,
       coalesce(*COLUMNS('^likeWoodW[0-9]+$')) AS likeWood,
       coalesce(*COLUMNS('^likeWestW[0-9]+$')) AS likeWest,
       coalesce(*COLUMNS('^wt_newW[0-9]+$')) AS wt_new
FROM panel_wide w
JOIN entries e USING (id)
