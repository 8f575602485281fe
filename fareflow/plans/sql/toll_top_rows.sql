WITH
-- include _tolls
, good AS (SELECT "timestamp", vehicle_id, vehicle_type, toll_plaza_id FROM toll_dec WHERE reason IS NULL)
SELECT CAST(row_number() OVER (ORDER BY "timestamp", vehicle_id, toll_plaza_id, vehicle_type) AS INTEGER) AS row_no,
       "timestamp", vehicle_id, vehicle_type, toll_plaza_id
FROM good
ORDER BY row_no
LIMIT 10
