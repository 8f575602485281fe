-- Toll lines under the ingest rules: one row per distinct message with the
-- typed columns and reject reason.
toll_msg AS (
  SELECT DISTINCT topic, "partition", "offset", decode(value) AS text FROM toll_messages
),
toll_split AS (
  SELECT *, string_split(text, ',') AS parts FROM toll_msg
),
toll_fields AS (
  SELECT topic, "partition", "offset", text,
    CASE WHEN text IS NOT NULL THEN len(parts) END AS field_count,
    CASE WHEN len(parts) = 4 THEN parts[1] END AS f1,
    CASE WHEN len(parts) = 4 THEN parts[2] END AS f2,
    CASE WHEN len(parts) = 4 THEN parts[3] END AS f3,
    CASE WHEN len(parts) = 4 THEN parts[4] END AS f4
  FROM toll_split
),
toll_typed AS (
  SELECT *,
    regexp_replace(f1, '\s+', ' ', 'g') AS c1,
    regexp_replace(f2, '^\s+|\s+$', '', 'g') AS c2,
    regexp_replace(f4, '^\s+|\s+$', '', 'g') AS c4
  FROM toll_fields
),
toll_parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(c1, '([A-Za-z]{3}) ([A-Za-z]{3}) (\d{1,2}) (\d{2}):(\d{2}):(\d{2}) (\d{4})')
          AND lower(regexp_extract(c1, '^([A-Za-z]{3})', 1)) IN ('mon', 'tue', 'wed', 'thu', 'fri', 'sat', 'sun')
          AND lower(regexp_extract(c1, '^[A-Za-z]{3} ([A-Za-z]{3})', 1))
              IN ('jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec')
         THEN TRY_STRPTIME(lower(substr(c1, 5)), '%b %d %H:%M:%S %Y') END AS ts,
    CASE WHEN regexp_full_match(c2, '[+-]?\d+') THEN TRY_CAST(c2 AS INTEGER) END AS vehicle_id,
    CASE WHEN regexp_full_match(c4, '[+-]?\d+') THEN TRY_CAST(c4 AS SMALLINT) END AS toll_plaza_id
  FROM toll_typed
),
toll_dec AS (
  SELECT topic, "partition", "offset", text, field_count, f1, f2, f3, f4,
    CASE WHEN text IS NULL THEN 'null_body'
         WHEN field_count <> 4 THEN 'field_count'
         WHEN ts IS NULL THEN 'bad_time'
         WHEN vehicle_id IS NULL OR toll_plaza_id IS NULL THEN 'bad_id'
         WHEN length(f3) > 15 THEN 'bad_type'
    END AS reason,
    ts AS "timestamp", vehicle_id, f3 AS vehicle_type, toll_plaza_id
  FROM toll_parsed
)
