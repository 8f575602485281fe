WITH env AS (
  SELECT topic, "partition", "offset", value FROM ride_messages
  UNION ALL SELECT topic, "partition", "offset", value FROM green_trip_messages
  UNION ALL SELECT topic, "partition", "offset", value FROM toll_messages
  UNION ALL SELECT topic, "partition", "offset", value FROM atm_messages
),
msgs AS (SELECT DISTINCT * FROM env),
prev AS (
  SELECT *, lag(value) OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev_value FROM msgs
),
per AS (
  SELECT topic, "partition", count(*) AS messages,
         count(*) FILTER (WHERE value IS NOT NULL AND prev_value IS NOT NULL AND value = prev_value) AS repeated_bodies,
         min("offset") AS min_offset, max("offset") AS max_offset
  FROM prev GROUP BY ALL
),
rows AS (SELECT topic, "partition", count(*) AS "rows" FROM env GROUP BY ALL)
SELECT r.topic, r."partition", r."rows", p.messages, r."rows" - p.messages AS repeated_rows,
       p.repeated_bodies, p.min_offset, p.max_offset
FROM rows r JOIN per p USING (topic, "partition")
