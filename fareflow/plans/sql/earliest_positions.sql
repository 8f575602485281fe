WITH
-- include _groups
SELECT group_id, topic, "partition", first_offset AS new_position FROM group_parts
