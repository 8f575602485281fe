-- Green messages as the windowed jobs read them (lenient rules, four
-- fields): one row per distinct message with reason and event time.
green_msg AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp" AS arrival,
         CASE WHEN starts_with(decode(value), chr(65279)) THEN substr(decode(value), 2)
              ELSE decode(value) END AS body,
         value IS NULL AS no_body
  FROM green_trip_messages
),
green_raw AS (
  SELECT *,
    json_type(j) = 'OBJECT' AS is_obj,
    json_type(j, '$.lpep_pickup_datetime') AS k_pick,
    json_type(j, '$.PULocationID') AS k_pu,
    json_type(j, '$.tip_amount') AS k_tip,
    json_type(j, '$.total_amount') AS k_amt,
    json_extract_string(j, '$.lpep_pickup_datetime') AS s_pick,
    TRY_CAST(json_extract_string(j, '$.PULocationID') AS DECIMAL(38,9)) AS d_pu,
    TRY_CAST(json_extract_string(j, '$.tip_amount') AS DOUBLE) AS d_tip,
    TRY_CAST(json_extract_string(j, '$.total_amount') AS DOUBLE) AS d_amt
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM green_msg)
),
green_ok AS (
  SELECT *,
    k_pick = 'VARCHAR' AS ok_pick,
    k_pu IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR') AND d_pu = floor(d_pu)
      AND TRY_CAST(d_pu AS INTEGER) IS NOT NULL AS ok_pu,
    k_tip IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR') AND d_tip IS NOT NULL AS ok_tip,
    k_amt IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR') AND d_amt IS NOT NULL AS ok_amt
  FROM green_raw
),
green_dec AS (
  SELECT topic, "partition", "offset", arrival,
    CASE WHEN no_body THEN 'null_body'
         WHEN NOT coalesce(is_obj, false) THEN 'not_json'
         WHEN (coalesce(k_pick, 'NULL') <> 'NULL' AND NOT coalesce(ok_pick, false))
           OR (coalesce(k_pu, 'NULL') <> 'NULL' AND NOT coalesce(ok_pu, false))
           OR (coalesce(k_tip, 'NULL') <> 'NULL' AND NOT coalesce(ok_tip, false))
           OR (coalesce(k_amt, 'NULL') <> 'NULL' AND NOT coalesce(ok_amt, false)) THEN 'bad_value'
         WHEN event_ts IS NULL THEN 'bad_time'
    END AS reason,
    CASE WHEN ok_pick THEN s_pick END AS lpep_pickup_datetime,
    CASE WHEN ok_pu THEN CAST(d_pu AS INTEGER) END AS PULocationID,
    CASE WHEN ok_tip THEN d_tip END AS tip_amount,
    CASE WHEN ok_amt THEN d_amt END AS total_amount,
    event_ts
  FROM (SELECT *, CASE WHEN ok_pick AND regexp_full_match(s_pick, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                       THEN TRY_STRPTIME(s_pick, '%Y-%m-%d %H:%M:%S') END AS event_ts
        FROM green_ok)
),
green_good AS (
  SELECT * FROM green_dec WHERE reason IS NULL
)
