SELECT DISTINCT member_id, elig_month FROM coverage
WHERE cover_medical = 'Y' AND member_id IS NOT NULL AND elig_month IS NOT NULL
