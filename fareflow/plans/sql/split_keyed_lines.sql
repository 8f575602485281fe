SELECT seq,
  CASE WHEN strpos(line, ':') > 0 THEN substr(line, 1, strpos(line, ':') - 1) END AS "key",
  CASE WHEN strpos(line, ':') > 0 THEN substr(line, strpos(line, ':') + 1) END AS value,
  coalesce(strpos(line, ':') > 0, false) AS ok
FROM producer_lines
