-- uses: distinct_requests
SELECT area_id, to_timestamp(floor(epoch(submitted_at) / 3600) * 3600) AS hour_start,
    count(*) AS n_requests,
    count(*) FILTER (track = 'physics') AS n_physics, count(*) FILTER (track = 'history') AS n_history,
    count(*) FILTER (epoch_us(received_at) - epoch_us(submitted_at) > 3600e6) AS n_late
FROM distinct_requests GROUP BY ALL
