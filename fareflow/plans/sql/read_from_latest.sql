SELECT DISTINCT "partition", "offset", decode(value) AS value
FROM ride_messages
WHERE "timestamp" > TIMESTAMPTZ '2026-03-16 00:00:00+00'
