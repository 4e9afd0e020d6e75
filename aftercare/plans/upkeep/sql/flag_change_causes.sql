WITH merged_claims AS $merge_claim_changes, old AS $stay_verdicts, new AS (
    WITH claims AS (FROM merged_claims) SELECT * FROM $stay_verdicts
), paired AS (
    SELECT coalesce(old.member_id, new.member_id) AS member_id, coalesce(old.admit_date, new.admit_date) AS admit_date,
           coalesce(old.discharge_date, new.discharge_date) AS discharge_date,
           coalesce(old.verdict, 'absent') AS verdict_before, coalesce(new.verdict, 'absent') AS verdict_after,
           coalesce(old.reasons, []) AS failed_before, coalesce(new.reasons, []) AS failed_after
    FROM old FULL JOIN new ON old.member_id = new.member_id
     AND old.admit_date IS NOT DISTINCT FROM new.admit_date AND old.discharge_date = new.discharge_date
)
SELECT member_id, admit_date, discharge_date, verdict_before, verdict_after,
       list_filter(failed_after, lambda reason: NOT list_contains(failed_before, reason)) AS new_reasons,
       list_filter(failed_before, lambda reason: NOT list_contains(failed_after, reason)) AS cleared_reasons
FROM paired WHERE verdict_before <> verdict_after
