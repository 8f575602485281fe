WITH
-- include _bank
, used AS (
  SELECT d_tx::BIGINT AS id, count(*) AS messages, count(DISTINCT d_atm::INTEGER) AS atms
  FROM bank_dec JOIN bank_raw USING (topic, "partition", "offset")
  WHERE reason IS NULL AND d_tx IS NOT NULL GROUP BY 1
),
following AS (SELECT id, lead(id) OVER (ORDER BY id) AS next_id FROM used)
SELECT 'missing' AS kind, id + 1 AS first_id, next_id - 1 AS last_id, 0 AS messages, 0 AS atms
FROM following WHERE next_id > id + 1
UNION ALL SELECT 'repeated', id, id, messages, atms FROM used WHERE messages > 1
