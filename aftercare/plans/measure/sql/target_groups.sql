SELECT line_id, readmit_case_id, readmit_planned_eligible_yn, readmit_planned_yn, count(readmit_line_id) AS group_links,
       (sum(count(readmit_line_id)) OVER (PARTITION BY line_id))::BIGINT AS stay_links
FROM $index_stays i JOIN claims USING (line_id)
GROUP BY line_id, readmit_case_id, readmit_planned_eligible_yn, readmit_planned_yn
