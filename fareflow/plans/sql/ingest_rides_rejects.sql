WITH
-- include _rides
SELECT d.topic, d."partition", d."offset", d.reason AS reject_reason, m.value
FROM ride_dec d
JOIN (SELECT DISTINCT topic, "partition", "offset", decode(value) AS value FROM ride_messages) m
  USING (topic, "partition", "offset")
WHERE d.reason IS NOT NULL
