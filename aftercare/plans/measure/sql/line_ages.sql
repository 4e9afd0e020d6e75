SELECT line_id, (discharge_date - dob) / 365.25::DOUBLE AS age, floor(age)::BIGINT AS whole_years FROM $line_birth_dates
