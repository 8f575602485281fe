WITH
-- include _green_strict
SELECT d.topic, d."partition", d."offset", d.reason AS reject_reason, m.value
FROM gs_dec d
JOIN (SELECT DISTINCT topic, "partition", "offset", decode(value) AS value FROM green_trip_messages) m
  USING (topic, "partition", "offset")
WHERE d.reason IS NOT NULL
