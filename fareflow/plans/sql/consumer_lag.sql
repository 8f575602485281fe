WITH
-- include _groups
SELECT group_id, topic, "partition", position AS current_offset, last_offset + 1 AS log_end_offset,
       last_offset + 1 - position AS lag
FROM group_parts
