WITH
-- include _groups
, moved AS (
  SELECT *, least(greatest(coalesce(position, first_offset) - 2, first_offset), last_offset + 1) AS new_position
  FROM group_parts
)
SELECT gp.group_id, m.topic, m."partition", m."offset", m.value
FROM all_msgs m JOIN moved gp ON gp.topic = m.topic AND gp."partition" = m."partition"
WHERE m."offset" >= gp.new_position
