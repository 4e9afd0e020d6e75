-- CSV keeps every value except empty text, which comes back as null.
WITH loaded_claims AS (
    SELECT line_id, admit_date, discharge_date, admits,
           nullif(COLUMNS(* EXCLUDE (line_id, admit_date, discharge_date, admits, received_at)), '')
    FROM claims
), loaded_codes AS (
    SELECT nullif(code, '') AS code FROM codes
)
SELECT * FROM (WITH claims AS (FROM loaded_claims), codes AS (FROM loaded_codes) SELECT * FROM $snf_readmission)
