WITH held AS (
    UNPIVOT (SELECT COLUMNS('_key$') FROM fact_request) ON COLUMNS(*) INTO NAME foreign_key VALUE key
), stored AS (
    SELECT unnest(['open_date_key', 'sla_date_key', 'close_date_key']) AS foreign_key,
        strftime(day, '%Y%m%d')::BIGINT AS key
    FROM range(DATE '2015-01-01', DATE '2041-01-01', INTERVAL 1 DAY) days (day)
    UNION
    SELECT unnest(['open_time_key', 'sla_time_key', 'close_time_key']),
        strftime(epoch_ms(second * 1000), '%H%M%S')::BIGINT
    FROM range(86400) seconds (second)
    UNION SELECT 'request_dtl_key', request_dtl_key FROM dim_request_dtl
    UNION SELECT 'source_key', source_key FROM dim_source
    UNION SELECT 'location_key', location_key FROM dim_location
    UNION SELECT 'location_dtl_key', location_dtl_key FROM dim_location_dtl
)
SELECT foreign_key,
    count(*) FILTER (held.key = -1) AS unknown_facts,
    count(*) FILTER (held.key <> -1 AND stored.key IS NOT NULL) AS matched_facts,
    count(*) FILTER (held.key <> -1 AND stored.key IS NULL) AS dangling_facts,
    count(DISTINCT held.key) FILTER (held.key <> -1 AND stored.key IS NULL) AS dangling_keys,
    count(*) FILTER (stored.key <> -1 AND held.key IS NULL) AS unused_keys
FROM held FULL JOIN stored USING (foreign_key, key)
GROUP BY foreign_key
