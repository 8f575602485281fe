WITH
-- include _tolls
, passages AS (SELECT DISTINCT "timestamp" AS t, vehicle_id, toll_plaza_id FROM toll_dec WHERE reason IS NULL),
legs AS (
  SELECT lag(toll_plaza_id) OVER w AS from_plaza, toll_plaza_id AS to_plaza, vehicle_id,
         (epoch_us(t) - epoch_us(lag(t) OVER w)) / 1e6 AS seconds
  FROM passages WINDOW w AS (PARTITION BY vehicle_id ORDER BY t, toll_plaza_id)
)
SELECT from_plaza, to_plaza, count(*) AS legs, count(DISTINCT vehicle_id) AS vehicles,
       median(seconds) AS median_seconds
FROM legs WHERE from_plaza IS NOT NULL GROUP BY ALL
