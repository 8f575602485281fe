WITH
-- include _rides
,
-- include _green_strict
,
-- include _tolls
,
-- include _bank
, outcomes AS (
  SELECT topic, reason FROM ride_dec
  UNION ALL SELECT topic, reason FROM gs_dec
  UNION ALL SELECT topic, reason FROM toll_dec
  UNION ALL SELECT topic, reason FROM bank_dec
),
envelopes AS (
  SELECT topic, count(*) AS rows_read FROM (
    SELECT topic FROM ride_messages UNION ALL SELECT topic FROM green_trip_messages
    UNION ALL SELECT topic FROM toll_messages UNION ALL SELECT topic FROM atm_messages)
  GROUP BY topic
)
SELECT v.topic, e.rows_read, count(*) AS messages,
       count(*) FILTER (WHERE reason IS NULL) AS accepted,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected
FROM outcomes v JOIN envelopes e USING (topic)
GROUP BY v.topic, e.rows_read
