WITH
-- include _green_window
, batches AS (
  SELECT epoch_us(arrival) // 10000000 AS slot, max(CASE WHEN reason IS NULL THEN event_ts END) AS latest
  FROM green_dec GROUP BY slot
),
marks AS (
  SELECT slot, max(latest) OVER (ORDER BY slot ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
         - INTERVAL 5 SECOND AS watermark
  FROM batches
),
earlier AS (SELECT slot, lag(watermark) OVER (ORDER BY slot) AS passed FROM marks),
judged AS (
  SELECT date_trunc('hour', event_ts) AS window_start, tip_amount,
         coalesce(date_trunc('hour', event_ts) + INTERVAL 1 HOUR <= passed, false) AS late
  FROM green_good JOIN earlier ON slot = epoch_us(arrival) // 10000000
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS messages,
       count(*) FILTER (late) AS dropped,
       CAST(sum(CAST(tip_amount AS DECIMAL(18,2))) FILTER (late) AS DOUBLE) AS dropped_tip
FROM judged GROUP BY window_start HAVING count(*) FILTER (late) > 0
