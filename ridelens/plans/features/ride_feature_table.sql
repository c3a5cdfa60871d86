WITH examples AS (
    SELECT * FROM joined_all
    WHERE NOT cancelled AND star_rating IS NOT NULL AND driver_birth_date IS NOT NULL
      AND driver_median_income IS NOT NULL AND vehicle_year IS NOT NULL
      AND vehicle_color IS NOT NULL AND vehicle_make IS NOT NULL
),
colors AS (
    SELECT vehicle_color, (row_number() OVER (ORDER BY count(*) DESC, vehicle_color) - 1)::INT AS color_index
    FROM examples
    WHERE vehicle_color IS NOT NULL
    GROUP BY vehicle_color
),
makes AS (
    SELECT vehicle_make, (row_number() OVER (ORDER BY count(*) DESC, vehicle_make) - 1)::INT AS make_index
    FROM examples
    WHERE vehicle_make IS NOT NULL
    GROUP BY vehicle_make
),
coded AS (
    SELECT DISTINCT *, (SELECT count(*) FROM colors) AS n_colors, (SELECT count(*) FROM makes) AS n_makes
    FROM examples JOIN colors USING (vehicle_color) JOIN makes USING (vehicle_make)
),
vectors AS (
    SELECT ride_id, star_rating,
           [(review IS NOT NULL)::INT,
            2024 - year(driver_birth_date) - (strftime(driver_birth_date, '%m-%d') > '05-01')::INT,
            driver_median_income,
            vehicle_year]
           || list_transform(range(n_colors - 1), lambda code: (code = color_index)::INT)
           || list_transform(range(n_makes - 1), lambda code: (code = make_index)::INT) AS slots
    FROM coded
)
SELECT *
FROM (
    SELECT ride_id, unnest(range(len(slots)))::INT AS slot, unnest(slots)::DOUBLE AS slot_value,
           len(slots)::INT AS n_slots, star_rating, (star_rating > 4)::INT AS high_rating
    FROM vectors
)
WHERE slot_value <> 0
