SELECT line_id, (discharge_date - admit_date)::INT AS stay_days,
       (make_timestamp(epoch_us(received_at))::DATE - discharge_date)::INT AS days_to_receipt,
       last_day(discharge_date) AS period_end
FROM claims
