WITH
-- include _groups
SELECT group_id, topic, "partition",
       least(greatest(coalesce(position, first_offset) - 2, first_offset), last_offset + 1) AS new_position
FROM group_parts
