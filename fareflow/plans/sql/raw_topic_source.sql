SELECT DISTINCT topic, "partition", "offset", decode("key") AS "key", decode(value) AS value, "timestamp"
FROM (SELECT * FROM ride_messages UNION ALL SELECT * FROM green_trip_messages
      UNION ALL SELECT * FROM toll_messages UNION ALL SELECT * FROM atm_messages)
