WITH merged_coverage AS $merge_coverage_changes
SELECT * FROM (WITH coverage AS (FROM merged_coverage) SELECT * FROM $enrollment_spans)
