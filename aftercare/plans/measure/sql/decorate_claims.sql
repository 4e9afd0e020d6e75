SELECT * FROM claims JOIN $snf_readmission f USING (line_id)
