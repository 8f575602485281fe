WITH messages AS (
  SELECT topic, "partition", "offset", "timestamp" FROM ride_messages
  UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM green_trip_messages
  UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM toll_messages
  UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM atm_messages
), hours AS (
  SELECT topic, "partition", hour_end, max(max("offset")) OVER (PARTITION BY topic, "partition" ORDER BY hour_end) + 1
         AS log_end_offset
  FROM (SELECT *, date_trunc('hour', CAST("timestamp" AS TIMESTAMP)) + INTERVAL 1 HOUR AS hour_end FROM messages)
  GROUP BY topic, "partition", hour_end
), positions AS (
  SELECT g.group_id, h.*, (
    SELECT arg_max(c.committed_offset, (c.commit_time, c.committed_offset)) FROM offset_commits c
    WHERE c.group_id = g.group_id AND c.topic = h.topic AND c."partition" = h."partition"
      AND CAST(c.commit_time AS TIMESTAMP) < h.hour_end) AS current_offset
  FROM (SELECT DISTINCT group_id, topic FROM offset_commits) g JOIN hours h ON g.topic = h.topic
)
SELECT group_id, topic, "partition", hour_end, current_offset, log_end_offset,
       CASE WHEN current_offset IS NOT NULL THEN greatest(log_end_offset - current_offset, 0) END AS lag
FROM positions
