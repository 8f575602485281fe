SELECT seq, atm_choice, coalesce(atm_choice IN ('1', '2'), false) AS accepted,
       CASE WHEN atm_choice IN ('1', '2') THEN CAST(atm_choice AS INTEGER) END AS atm_id
FROM atm_requests
