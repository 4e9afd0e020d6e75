SELECT member_id, min(dob) AS dob FROM members GROUP BY member_id
