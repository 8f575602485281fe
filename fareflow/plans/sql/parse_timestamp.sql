WITH msg AS (
  SELECT DISTINCT "partition", "offset",
         CASE WHEN starts_with(decode(value), chr(65279)) THEN substr(decode(value), 2)
              ELSE decode(value) END AS body
  FROM green_trip_messages
  WHERE value IS NOT NULL
),
obj AS (
  SELECT "partition", "offset", j FROM (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM msg)
  WHERE json_type(j) = 'OBJECT'
),
txt AS (
  SELECT "partition", "offset",
    CASE WHEN json_type(j, '$.lpep_pickup_datetime') = 'VARCHAR'
         THEN json_extract_string(j, '$.lpep_pickup_datetime') END AS pickup_text,
    CASE WHEN json_type(j, '$.lpep_dropoff_datetime') = 'VARCHAR'
         THEN json_extract_string(j, '$.lpep_dropoff_datetime') END AS dropoff_text
  FROM obj
)
SELECT "partition", "offset",
  pickup_text,
  CASE WHEN regexp_full_match(pickup_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
       THEN TRY_STRPTIME(pickup_text, '%Y-%m-%d %H:%M:%S') END AS pickup,
  dropoff_text,
  CASE WHEN regexp_full_match(dropoff_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
       THEN TRY_STRPTIME(dropoff_text, '%Y-%m-%d %H:%M:%S') END AS dropoff
FROM txt
