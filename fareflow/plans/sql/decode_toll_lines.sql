WITH
-- include _tolls
SELECT "partition", "offset", CAST(field_count AS INTEGER) AS field_count,
       coalesce(field_count = 4, false) AS ok, f1, f2, f3, f4
FROM toll_dec
