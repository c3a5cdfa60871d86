WITH examples AS (
    SELECT * FROM joined_all
    WHERE NOT cancelled AND star_rating IS NOT NULL AND driver_birth_date IS NOT NULL
      AND driver_median_income IS NOT NULL AND vehicle_year IS NOT NULL
      AND vehicle_color IS NOT NULL AND vehicle_make IS NOT NULL
),
counts AS (
    SELECT 'vehicle_color' AS feature, vehicle_color AS category, count(*) AS n_rides FROM examples GROUP BY ALL
    UNION ALL
    SELECT 'vehicle_make', vehicle_make, count(*) FROM examples GROUP BY ALL
)
SELECT feature, category,
       (row_number() OVER (PARTITION BY feature ORDER BY n_rides DESC, category) - 1)::INT AS category_index,
       n_rides,
       category_index < count(*) OVER (PARTITION BY feature) - 1 AS has_slot
FROM counts
