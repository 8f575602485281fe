WITH
-- include _groups
, lag AS (
  SELECT group_id, topic, position, last_offset + 1 - position AS lag FROM group_parts
)
SELECT group_id, topic, count(*) AS partitions, count(*) FILTER (WHERE position IS NULL) AS unpositioned,
       sum(lag) AS total_lag, max(lag) AS max_lag
FROM lag GROUP BY ALL
