SELECT line_id, readmit_yn, readmit_planned_eligible_yn, readmit_planned_yn, snfrm_numer_yn, snfrm_denom_yn
FROM $measure_flags f JOIN claims USING (line_id)
