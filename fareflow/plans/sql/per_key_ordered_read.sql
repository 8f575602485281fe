WITH keyed AS (
  SELECT DISTINCT "partition", "offset", decode("key") AS "key", decode(value) AS text
  FROM atm_messages
  WHERE "key" IS NOT NULL
)
SELECT "key", row_number() OVER (PARTITION BY "key" ORDER BY "partition", "offset") AS key_seq,
       "partition", "offset", "key" || ':' || text AS line
FROM keyed
