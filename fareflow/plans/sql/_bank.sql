-- ATM transaction messages: exactly atm_id and trans_id, whole numbers.
bank_msg AS (
  SELECT DISTINCT topic, "partition", "offset", decode(value) AS body, value IS NULL AS no_body
  FROM atm_messages
),
bank_raw AS (
  SELECT *,
    json_type(j) = 'OBJECT' AS is_obj,
    CASE WHEN json_type(j) = 'OBJECT' THEN len(json_keys(j)) END AS n_keys,
    json_type(j, '$.atm_id') AS k_atm, json_type(j, '$.trans_id') AS k_tx,
    TRY_CAST(json_extract_string(j, '$.atm_id') AS DECIMAL(38,9)) AS d_atm,
    TRY_CAST(json_extract_string(j, '$.trans_id') AS DECIMAL(38,9)) AS d_tx
  FROM (SELECT *, CASE WHEN NOT starts_with(body, chr(65279)) AND json_valid(body) THEN body END AS j
        FROM bank_msg)
),
bank_dec AS (
  SELECT topic, "partition", "offset",
    CASE WHEN no_body THEN 'null_body'
         WHEN NOT coalesce(is_obj, false) THEN 'not_json'
         WHEN k_atm IS NULL OR k_tx IS NULL THEN 'missing_field'
         WHEN n_keys <> 2 THEN 'extra_field'
         WHEN (k_atm <> 'NULL' AND NOT (k_atm IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND d_atm = floor(d_atm)
                                        AND TRY_CAST(d_atm AS INTEGER) IS NOT NULL))
           OR (k_tx <> 'NULL' AND NOT (k_tx IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND d_tx = floor(d_tx)
                                       AND TRY_CAST(d_tx AS BIGINT) IS NOT NULL)) THEN 'bad_value'
    END AS reason
  FROM bank_raw
)
