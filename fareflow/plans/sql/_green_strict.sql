-- Green messages under the strict rules (exactly the eight fields, JSON
-- numbers or strings, no byte-order mark), plus the typed-table rules:
-- whole passenger count (bad_value) and exact times (bad_time).
gs_msg AS (
  SELECT DISTINCT topic, "partition", "offset", decode(value) AS body, value IS NULL AS no_body
  FROM green_trip_messages
),
gs_raw AS (
  SELECT *,
    json_type(j) = 'OBJECT' AS is_obj,
    CASE WHEN json_type(j) = 'OBJECT' THEN len(json_keys(j)) END AS n_keys,
    json_type(j, '$.lpep_pickup_datetime') AS k_pick,
    json_type(j, '$.lpep_dropoff_datetime') AS k_drop,
    json_type(j, '$.PULocationID') AS k_pu,
    json_type(j, '$.DOLocationID') AS k_do,
    json_type(j, '$.passenger_count') AS k_pc,
    json_type(j, '$.trip_distance') AS k_dist,
    json_type(j, '$.tip_amount') AS k_tip,
    json_type(j, '$.total_amount') AS k_amt,
    json_extract_string(j, '$.lpep_pickup_datetime') AS s_pick,
    json_extract_string(j, '$.lpep_dropoff_datetime') AS s_drop,
    TRY_CAST(json_extract_string(j, '$.PULocationID') AS DECIMAL(38,9)) AS d_pu,
    TRY_CAST(json_extract_string(j, '$.DOLocationID') AS DECIMAL(38,9)) AS d_do,
    TRY_CAST(json_extract_string(j, '$.passenger_count') AS DOUBLE) AS d_pc,
    TRY_CAST(json_extract_string(j, '$.trip_distance') AS DOUBLE) AS d_dist,
    TRY_CAST(json_extract_string(j, '$.tip_amount') AS DOUBLE) AS d_tip,
    TRY_CAST(json_extract_string(j, '$.total_amount') AS DOUBLE) AS d_amt
  FROM (SELECT *, CASE WHEN NOT starts_with(body, chr(65279)) AND json_valid(body) THEN body END AS j
        FROM gs_msg)
),
gs_kinds AS (
  SELECT *,
    k_pick IS NULL OR k_drop IS NULL OR k_pu IS NULL OR k_do IS NULL OR k_pc IS NULL
      OR k_dist IS NULL OR k_tip IS NULL OR k_amt IS NULL AS missing,
    k_pick NOT IN ('VARCHAR', 'NULL') OR k_drop NOT IN ('VARCHAR', 'NULL')
      OR (k_pu <> 'NULL' AND NOT (k_pu IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND d_pu = floor(d_pu)
                                  AND TRY_CAST(d_pu AS INTEGER) IS NOT NULL))
      OR (k_do <> 'NULL' AND NOT (k_do IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND d_do = floor(d_do)
                                  AND TRY_CAST(d_do AS INTEGER) IS NOT NULL))
      OR k_pc NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
      OR k_dist NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
      OR k_tip NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
      OR k_amt NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL') AS bad_kind,
    d_pc IS NOT NULL AND (d_pc <> floor(d_pc) OR TRY_CAST(d_pc AS INTEGER) IS NULL) AS bad_pc,
    CASE WHEN regexp_full_match(s_pick, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN TRY_STRPTIME(s_pick, '%Y-%m-%d %H:%M:%S') END AS t_pick,
    CASE WHEN regexp_full_match(s_drop, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN TRY_STRPTIME(s_drop, '%Y-%m-%d %H:%M:%S') END AS t_drop
  FROM gs_raw
),
gs_dec AS (
  SELECT topic, "partition", "offset",
    CASE WHEN no_body THEN 'null_body'
         WHEN NOT coalesce(is_obj, false) THEN 'not_json'
         WHEN missing THEN 'missing_field'
         WHEN n_keys <> 8 THEN 'extra_field'
         WHEN bad_kind THEN 'bad_value'
    END AS strict_reason,
    CASE WHEN no_body THEN 'null_body'
         WHEN NOT coalesce(is_obj, false) THEN 'not_json'
         WHEN missing THEN 'missing_field'
         WHEN n_keys <> 8 THEN 'extra_field'
         WHEN bad_kind OR bad_pc THEN 'bad_value'
         WHEN t_pick IS NULL OR t_drop IS NULL THEN 'bad_time'
    END AS reason,
    s_pick, s_drop, t_pick, t_drop,
    CAST(d_pu AS INTEGER) AS PULocationID, CAST(d_do AS INTEGER) AS DOLocationID,
    d_pc AS passenger_count, d_dist AS trip_distance, d_tip AS tip_amount, d_amt AS total_amount
  FROM gs_kinds
)
