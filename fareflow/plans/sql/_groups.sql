-- Consumer groups, the partitions of their topics and their positions.
all_msgs AS (
  SELECT DISTINCT topic, "partition", "offset", decode(value) AS value FROM (
    SELECT topic, "partition", "offset", value FROM ride_messages
    UNION ALL SELECT topic, "partition", "offset", value FROM green_trip_messages
    UNION ALL SELECT topic, "partition", "offset", value FROM toll_messages
    UNION ALL SELECT topic, "partition", "offset", value FROM atm_messages)
),
bounds AS (
  SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset
  FROM all_msgs GROUP BY ALL
),
positions AS (
  SELECT group_id, topic, "partition",
         arg_max(committed_offset, (commit_time, committed_offset)) AS position
  FROM offset_commits GROUP BY ALL
),
group_parts AS (
  SELECT g.group_id, b.topic, b."partition", b.first_offset, b.last_offset, p.position
  FROM (SELECT DISTINCT group_id, topic FROM offset_commits) g
  JOIN bounds b ON b.topic = g.topic
  LEFT JOIN positions p ON p.group_id = g.group_id AND p.topic = b.topic AND p."partition" = b."partition"
)
