SELECT CASE WHEN cancelled IS NULL THEN 'unknown_status'
            WHEN cancelled THEN 'cancelled'
            WHEN star_rating IS NULL THEN 'unrated'
            WHEN driver_birth_date IS NULL OR driver_median_income IS NULL OR vehicle_year IS NULL
              OR vehicle_color IS NULL OR vehicle_make IS NULL THEN 'missing_feature'
            ELSE 'example' END AS status,
       cancelled IS FALSE AS completed,
       count(*) AS n_rides
FROM joined_all
GROUP BY ALL
