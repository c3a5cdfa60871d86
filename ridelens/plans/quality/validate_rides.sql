SELECT id AS ride_id,
       CASE WHEN cancelled IS NULL THEN 'no_status'
            WHEN date_time IS NULL THEN 'no_time'
            WHEN rider_id IS NULL OR rider_id NOT IN (SELECT id FROM riders) THEN 'unknown_rider'
            WHEN driver_id IS NOT NULL AND driver_id NOT IN (SELECT id FROM drivers) THEN 'unknown_driver'
            WHEN driver_id IS NULL AND NOT cancelled THEN 'unknown_driver'
            WHEN distance < 0 OR (distance IS NULL AND NOT cancelled) THEN 'bad_distance'
            WHEN star_rating < 1 OR star_rating > 5 THEN 'bad_rating'
            ELSE 'valid' END AS verdict,
       count(*) AS n_copies
FROM rides
GROUP BY 1, 2
