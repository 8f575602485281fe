WITH
-- include _groups
, commits AS (SELECT DISTINCT * FROM offset_commits),
reads AS (
  SELECT group_id, topic, "partition", committed_offset AS until,
         coalesce(lag(committed_offset) OVER (PARTITION BY group_id, topic, "partition"
                                              ORDER BY commit_time, committed_offset), first_offset) AS since
  FROM commits JOIN bounds USING (topic, "partition")
),
per_message AS (
  SELECT g.group_id, m.topic, m."partition", m."offset", count(r.until) AS times_read
  FROM group_parts g JOIN all_msgs m ON m.topic = g.topic AND m."partition" = g."partition"
  LEFT JOIN reads r ON r.group_id = g.group_id AND r.topic = m.topic AND r."partition" = m."partition"
                   AND m."offset" >= r.since AND m."offset" < r.until
  GROUP BY ALL
)
SELECT group_id, topic, "partition", times_read, count(*) AS messages FROM per_message GROUP BY ALL
