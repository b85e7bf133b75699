-- uses: ingest_history_csv, ingest_request_csv
SELECT id,
       round_even(CASE WHEN five >= 0 THEN five WHEN two >= 0 THEN two ELSE coalesce(one, 0) END, 0)::BIGINT AS demand,
       CASE WHEN five >= 0 THEN 'five_keys' WHEN two >= 0 THEN 'depot_channel'
            WHEN one IS NOT NULL THEN 'depot' ELSE 'default' END AS match_level
FROM ingest_request_csv
NATURAL LEFT JOIN (
    SELECT depot_id, channel_id, route_id, client_id, product_id, avg(demand) AS five
    FROM ingest_history_csv GROUP BY ALL
)
NATURAL LEFT JOIN (SELECT depot_id, channel_id, avg(demand) AS two FROM ingest_history_csv GROUP BY ALL)
NATURAL LEFT JOIN (SELECT depot_id, avg(demand) AS one FROM ingest_history_csv GROUP BY ALL)
