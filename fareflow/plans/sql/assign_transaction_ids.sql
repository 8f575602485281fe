SELECT seq, CAST(atm_choice AS INTEGER) AS atm_id,
       101 + row_number() OVER (ORDER BY seq) AS trans_id
FROM atm_requests
WHERE atm_choice IN ('1', '2')
