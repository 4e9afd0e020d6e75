WITH receipts AS (
    SELECT line_id, member_id, case_id, service_line, make_timestamp(epoch_us(received_at))::DATE AS received_on FROM claims
), arrivals AS (
    SELECT date_trunc('month', c.index_discharge_date)::DATE AS discharge_month,
           greatest(
               (SELECT received_on FROM receipts WHERE line_id = c.index_line_id),
               (SELECT min(received_on) FROM receipts r
                WHERE r.member_id = c.member_id AND r.case_id = c.case_id AND r.service_line = 'I31')
           ) AS case_on,
           (SELECT received_on FROM receipts WHERE line_id = d.readmit_line_id) AS readmission_on
    FROM $snf_case_flags c LEFT JOIN $readmission_details d ON d.member_id = c.member_id AND d.case_id = c.case_id
    WHERE c.snfrm_denom_yn = 'Y'
), lags AS (
    SELECT kind, discharge_month, greatest(date_diff('month', discharge_month, arrived_on), 0) AS lag,
           date_diff('month', discharge_month, (SELECT max(received_on) FROM receipts)) AS age_months
    FROM (
        SELECT 'denominator' AS kind, discharge_month, case_on AS arrived_on FROM arrivals
        UNION ALL
        SELECT 'numerator', discharge_month, greatest(case_on, readmission_on) FROM arrivals WHERE readmission_on IS NOT NULL
    )
), factors AS (
    SELECT kind, k, coalesce(count(*) FILTER (lag <= k) / nullif(count(*) FILTER (lag < k), 0), 1) AS factor
    FROM lags JOIN (SELECT DISTINCT lag AS k FROM lags) ON age_months >= k GROUP BY kind, k
), weighted AS (
    SELECT *, coalesce((SELECT product(factor) FROM factors f WHERE f.kind = lags.kind AND k > age_months), 1) AS weight
    FROM lags WHERE age_months >= 0
)
SELECT discharge_month, age_months::INT AS age_months,
       count(*) FILTER (kind = 'denominator') AS denominator, count(*) FILTER (kind = 'numerator') AS numerator,
       sum(IF(kind = 'denominator', weight, 0)) AS completed_denominator,
       sum(IF(kind = 'numerator', weight, 0)) AS completed_numerator,
       completed_numerator / completed_denominator AS completed_rate
FROM weighted GROUP BY discharge_month, weighted.age_months
