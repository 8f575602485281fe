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
)
SELECT topic, reason, count(*) AS messages
FROM outcomes
WHERE reason IS NOT NULL
GROUP BY ALL
