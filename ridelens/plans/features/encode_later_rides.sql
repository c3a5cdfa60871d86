WITH earlier AS (SELECT * FROM joined_all WHERE NOT cancelled AND date_time < DATE '2024-04-01'),
colors AS (
    SELECT vehicle_color, (row_number() OVER (ORDER BY count(*) DESC, vehicle_color) - 1)::INT AS color_index
    FROM earlier
    WHERE vehicle_color IS NOT NULL
    GROUP BY vehicle_color
),
makes AS (
    SELECT vehicle_make, (row_number() OVER (ORDER BY count(*) DESC, vehicle_make) - 1)::INT AS make_index
    FROM earlier
    WHERE vehicle_make IS NOT NULL
    GROUP BY vehicle_make
)
SELECT DISTINCT ride_id, color_index, make_index,
       CASE WHEN vehicle_color IS NULL OR vehicle_make IS NULL THEN 'missing'
            WHEN color_index IS NULL OR make_index IS NULL THEN 'unseen'
            ELSE 'ok' END AS status
FROM joined_all LEFT JOIN colors USING (vehicle_color) LEFT JOIN makes USING (vehicle_make)
WHERE NOT cancelled AND date_time >= DATE '2024-04-01'
