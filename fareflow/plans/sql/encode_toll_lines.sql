WITH
-- include _tolls
SELECT strftime("timestamp", '%a %b ') || lpad(CAST(day("timestamp") AS VARCHAR), 2, ' ')
       || strftime("timestamp", ' %H:%M:%S %Y') || ',' || CAST(vehicle_id AS VARCHAR) || ','
       || vehicle_type || ',' || CAST(toll_plaza_id AS VARCHAR) AS line
FROM toll_dec
WHERE reason IS NULL
