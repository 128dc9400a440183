-- Reference rows of the poll_respondents_clean job.
SELECT DISTINCT * FROM poll_respondents
WHERE gender IS NOT NULL AND social_grade IS NOT NULL AND age_band IS NOT NULL AND con_vote IN (0.0, 1.0)
