SELECT DISTINCT line_id, risk_window_start, risk_window_end FROM $index_stays
