WITH
-- include _groups
, starts AS (
  SELECT group_id, topic, "partition", last_offset + 1 AS to_offset, unnest([1, 2, 3, 4]) AS run,
         unnest([least(greatest(coalesce(position, first_offset), first_offset), last_offset + 1),
                 first_offset, greatest(last_offset - 1, first_offset), last_offset + 1]) AS from_offset
  FROM group_parts
)
SELECT s.group_id, s.topic, s."partition", CAST(s.run AS INTEGER) AS run, s.from_offset, s.to_offset,
       count(DISTINCT m."offset") AS messages
FROM starts s LEFT JOIN all_msgs m
  ON m.topic = s.topic AND m."partition" = s."partition" AND m."offset" >= s.from_offset
GROUP BY ALL
