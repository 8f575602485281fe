WITH
-- include _tolls
SELECT topic, "partition", "offset", reason AS reject_reason, text AS value
FROM toll_dec
WHERE reason IS NOT NULL
