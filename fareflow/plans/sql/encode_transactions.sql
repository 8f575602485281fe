SELECT seq, json_object('atm_id', CAST(atm_choice AS INTEGER),
                        'trans_id', 101 + row_number() OVER (ORDER BY seq))::VARCHAR AS value
FROM atm_requests
WHERE atm_choice IN ('1', '2')
