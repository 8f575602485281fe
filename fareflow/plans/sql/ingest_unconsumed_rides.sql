WITH
-- include _rides
, pos AS (
  SELECT "partition", arg_max(committed_offset, (commit_time, committed_offset)) AS position
  FROM offset_commits
  WHERE group_id = 'rides-passthrough' AND topic = 'rides'
  GROUP BY ALL
)
SELECT PULocationID, DOLocationID, trip_distance, total_amount,
       make_timestamp(tpep_pickup_datetime * 1000) AS pickup_datetime
FROM ride_good r LEFT JOIN pos p USING ("partition")
WHERE p.position IS NULL OR r."offset" >= p.position
