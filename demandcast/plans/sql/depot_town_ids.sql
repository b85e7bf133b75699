SELECT depot_id, town, province, IF(regexp_full_match(token, '[0-9]{1,9}'), try_cast(token AS INT), NULL) AS town_id
FROM (SELECT *, regexp_extract(town, '[^\t-\r\x{85}\p{Z}]+') AS token FROM depot_towns)
