SELECT line_id, service_line,
       CASE WHEN service_line = 'I31' THEN 'SNF'
            WHEN service_line IN ('I11b', 'I11c') THEN 'IP_Rehab'
            ELSE 'IP_Acute' END AS stay_type
FROM $inpatient_lines
