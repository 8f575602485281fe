WITH
-- include _rides
, labelled AS (
  SELECT *, max(tpep_pickup_datetime) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM ride_good
)
SELECT "partition", "offset",
       make_timestamptz(tpep_pickup_datetime * 1000) AS event_time,
       arrival,
       epoch_ms(arrival) - tpep_pickup_datetime AS delay_ms,
       coalesce(tpep_pickup_datetime < prior_max - 5000, false) AS behind_watermark
FROM labelled
