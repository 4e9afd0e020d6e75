SELECT * FROM $line_birth_dates WHERE (discharge_date - dob) / 365.25 >= 65
