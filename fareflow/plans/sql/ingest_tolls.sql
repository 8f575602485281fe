WITH
-- include _tolls
SELECT "timestamp", vehicle_id, vehicle_type, toll_plaza_id FROM toll_dec WHERE reason IS NULL
