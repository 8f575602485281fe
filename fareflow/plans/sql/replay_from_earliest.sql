WITH
-- include _groups
SELECT gp.group_id, m.topic, m."partition", m."offset", m.value
FROM all_msgs m JOIN group_parts gp ON gp.topic = m.topic AND gp."partition" = m."partition"
