WITH msg AS (
  SELECT DISTINCT "partition", "offset", split_part(decode(value), ',', 1) AS text FROM toll_messages
),
norm AS (
  SELECT *, regexp_replace(text, '\s+', ' ', 'g') AS c1 FROM msg
)
SELECT "partition", "offset", text,
  CASE WHEN regexp_full_match(c1, '([A-Za-z]{3}) ([A-Za-z]{3}) (\d{1,2}) (\d{2}):(\d{2}):(\d{2}) (\d{4})')
        AND lower(regexp_extract(c1, '^([A-Za-z]{3})', 1)) IN ('mon', 'tue', 'wed', 'thu', 'fri', 'sat', 'sun')
        AND lower(regexp_extract(c1, '^[A-Za-z]{3} ([A-Za-z]{3})', 1))
            IN ('jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec')
       THEN TRY_STRPTIME(lower(substr(c1, 5)), '%b %d %H:%M:%S %Y') END AS ts
FROM norm
