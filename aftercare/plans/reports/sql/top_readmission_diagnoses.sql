SELECT facility_id, row_number() OVER (PARTITION BY facility_id ORDER BY count(*) DESC, readmit_dx)::INT AS place,
       readmit_dx, count(*) AS readmissions, count(*) / sum(count(*)) OVER (PARTITION BY facility_id) AS share
FROM $readmission_details WHERE facility_id IS NOT NULL AND readmit_dx IS NOT NULL
GROUP BY facility_id, readmit_dx
QUALIFY place <= 5
