-- Reference rows of the seat_covariate_enrich job.
WITH cov AS (SELECT DISTINCT * FROM seat_covariates),
stacked AS (
    SELECT CASE WHEN (SELECT COUNT(ons_code) FROM cov WHERE source = 'seat_demography') > 0 THEN ons_code ELSE gss_code END AS pcon25cd, pct_degree, pct_over65, pct_owner_occupied, median_age, CAST(NULL AS DOUBLE) AS leave_est_new, CAST(NULL AS DOUBLE) AS pct_managerial, CAST(NULL AS DOUBLE) AS pct_routine, CAST(NULL AS DOUBLE) AS pct_employed, CAST(NULL AS DOUBLE) AS pct_unemployed, CAST(NULL AS DOUBLE) AS pct_inactive FROM cov WHERE source = 'seat_demography'
    UNION ALL
    SELECT CASE WHEN (SELECT COUNT(ons_code) FROM cov WHERE source = 'seat_referendum') > 0 THEN ons_code ELSE gss_code END AS pcon25cd, CAST(NULL AS DOUBLE) AS pct_degree, CAST(NULL AS DOUBLE) AS pct_over65, CAST(NULL AS DOUBLE) AS pct_owner_occupied, CAST(NULL AS DOUBLE) AS median_age, leave_est_new, CAST(NULL AS DOUBLE) AS pct_managerial, CAST(NULL AS DOUBLE) AS pct_routine, CAST(NULL AS DOUBLE) AS pct_employed, CAST(NULL AS DOUBLE) AS pct_unemployed, CAST(NULL AS DOUBLE) AS pct_inactive FROM cov WHERE source = 'seat_referendum'
    UNION ALL
    SELECT CASE WHEN (SELECT COUNT(ons_code) FROM cov WHERE source = 'seat_occupation') > 0 THEN ons_code ELSE gss_code END AS pcon25cd, CAST(NULL AS DOUBLE) AS pct_degree, CAST(NULL AS DOUBLE) AS pct_over65, CAST(NULL AS DOUBLE) AS pct_owner_occupied, CAST(NULL AS DOUBLE) AS median_age, CAST(NULL AS DOUBLE) AS leave_est_new, pct_managerial, pct_routine, CAST(NULL AS DOUBLE) AS pct_employed, CAST(NULL AS DOUBLE) AS pct_unemployed, CAST(NULL AS DOUBLE) AS pct_inactive FROM cov WHERE source = 'seat_occupation'
    UNION ALL
    SELECT CASE WHEN (SELECT COUNT(ons_code) FROM cov WHERE source = 'seat_employment') > 0 THEN ons_code ELSE gss_code END AS pcon25cd, CAST(NULL AS DOUBLE) AS pct_degree, CAST(NULL AS DOUBLE) AS pct_over65, CAST(NULL AS DOUBLE) AS pct_owner_occupied, CAST(NULL AS DOUBLE) AS median_age, CAST(NULL AS DOUBLE) AS leave_est_new, CAST(NULL AS DOUBLE) AS pct_managerial, CAST(NULL AS DOUBLE) AS pct_routine, pct_employed, pct_unemployed, pct_inactive FROM cov WHERE source = 'seat_employment'
),
per_seat AS (SELECT pcon25cd, MAX(pct_degree) AS pct_degree, MAX(pct_over65) AS pct_over65, MAX(pct_owner_occupied) AS pct_owner_occupied, MAX(median_age) AS median_age, MAX(leave_est_new) AS leave_est_new, MAX(pct_managerial) AS pct_managerial, MAX(pct_routine) AS pct_routine, MAX(pct_employed) AS pct_employed, MAX(pct_unemployed) AS pct_unemployed, MAX(pct_inactive) AS pct_inactive FROM stacked WHERE pcon25cd IS NOT NULL GROUP BY pcon25cd),
seats AS (SELECT DISTINCT PCON25CD AS pcon25cd FROM msoa_seats)
SELECT s.pcon25cd, p.pct_degree, p.pct_over65, p.pct_owner_occupied, p.median_age, p.leave_est_new, p.pct_managerial, p.pct_routine, p.pct_employed, p.pct_unemployed, p.pct_inactive FROM seats s LEFT JOIN per_seat p ON p.pcon25cd = s.pcon25cd
