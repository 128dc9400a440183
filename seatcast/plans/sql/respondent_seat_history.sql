-- Runs of waves in which a respondent gave the same seat.
WITH seats AS (
    SELECT id, wave, max(pcon_code) AS pcon_code
    FROM panel_waves
    WHERE pcon_code <> '' AND id IS NOT NULL AND wave IS NOT NULL
    GROUP BY id, wave
), moves AS (
    SELECT *, pcon_code IS DISTINCT FROM lag(pcon_code) OVER (PARTITION BY id ORDER BY wave) AS moved
    FROM seats
), stays AS (
    SELECT *, sum(moved::int) OVER (PARTITION BY id ORDER BY wave) AS stay
    FROM moves
)
SELECT id, pcon_code, min(wave) AS first_wave, max(wave) AS last_wave, count(*)::int AS n_waves,
       stay = max(stay) OVER (PARTITION BY id) AS latest
FROM stays
GROUP BY id, stay, pcon_code
