SELECT DISTINCT "partition", "offset", decode(value) AS text FROM atm_messages
