SELECT DISTINCT "partition", "offset", decode(value) AS value, "timestamp" FROM ride_messages
