-- Ride messages under the ingest rules: one row per distinct message with
-- its typed fields and reject reason (NULL when good).
ride_msg AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp" AS arrival,
         CASE WHEN starts_with(decode(value), chr(65279)) THEN substr(decode(value), 2)
              ELSE decode(value) END AS body,
         value IS NULL AS no_body
  FROM ride_messages
),
ride_valid AS (
  SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM ride_msg
),
ride_raw AS (
  SELECT *,
    json_type(j) = 'OBJECT' AS is_obj,
    json_type(j, '$.PULocationID') AS k_pu,
    json_type(j, '$.DOLocationID') AS k_do,
    json_type(j, '$.trip_distance') AS k_dist,
    json_type(j, '$.total_amount') AS k_amt,
    json_type(j, '$.tpep_pickup_datetime') AS k_ts,
    TRY_CAST(json_extract_string(j, '$.PULocationID') AS DECIMAL(38,9)) AS d_pu,
    TRY_CAST(json_extract_string(j, '$.DOLocationID') AS DECIMAL(38,9)) AS d_do,
    TRY_CAST(json_extract_string(j, '$.trip_distance') AS DOUBLE) AS d_dist,
    TRY_CAST(json_extract_string(j, '$.total_amount') AS DOUBLE) AS d_amt,
    TRY_CAST(json_extract_string(j, '$.tpep_pickup_datetime') AS DECIMAL(38,9)) AS d_ts
  FROM ride_valid
),
ride_ok AS (
  SELECT *,
    k_pu IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR') AND d_pu = floor(d_pu)
      AND TRY_CAST(d_pu AS INTEGER) IS NOT NULL AS ok_pu,
    k_do IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR') AND d_do = floor(d_do)
      AND TRY_CAST(d_do AS INTEGER) IS NOT NULL AS ok_do,
    k_dist IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR') AND d_dist IS NOT NULL AS ok_dist,
    k_amt IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR') AND d_amt IS NOT NULL AS ok_amt,
    k_ts IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR') AND d_ts = floor(d_ts)
      AND TRY_CAST(d_ts AS BIGINT) IS NOT NULL AS ok_ts
  FROM ride_raw
),
ride_dec AS (
  SELECT topic, "partition", "offset", arrival,
    CASE WHEN no_body THEN 'null_body'
         WHEN NOT coalesce(is_obj, false) THEN 'not_json'
         WHEN (coalesce(k_pu, 'NULL') <> 'NULL' AND NOT coalesce(ok_pu, false))
           OR (coalesce(k_do, 'NULL') <> 'NULL' AND NOT coalesce(ok_do, false))
           OR (coalesce(k_dist, 'NULL') <> 'NULL' AND NOT coalesce(ok_dist, false))
           OR (coalesce(k_amt, 'NULL') <> 'NULL' AND NOT coalesce(ok_amt, false))
           OR (coalesce(k_ts, 'NULL') <> 'NULL' AND NOT coalesce(ok_ts, false)) THEN 'bad_value'
         WHEN coalesce(k_ts, 'NULL') = 'NULL' THEN 'missing_time'
    END AS reason,
    CASE WHEN ok_pu THEN CAST(d_pu AS INTEGER) END AS PULocationID,
    CASE WHEN ok_do THEN CAST(d_do AS INTEGER) END AS DOLocationID,
    CASE WHEN ok_dist THEN d_dist END AS trip_distance,
    CASE WHEN ok_amt THEN d_amt END AS total_amount,
    CASE WHEN ok_ts THEN CAST(d_ts AS BIGINT) END AS tpep_pickup_datetime
  FROM ride_ok
),
ride_good AS (
  SELECT * FROM ride_dec WHERE reason IS NULL
)
