WITH wanted AS (
    SELECT rides.id AS ride_id, driver_id, date_time, cancelled, star_rating,
           coalesce((SELECT min(review) FROM joined_all WHERE ride_id = rides.id),
                    (SELECT min(review) FROM ride_reviews WHERE ride_id = rides.id)) AS review,
           birth_date AS driver_birth_date, median_income AS driver_median_income,
           vehicle_year, vehicle_color, vehicle_make
    FROM rides LEFT JOIN drivers ON driver_id = drivers.id
)
SELECT ride_id,
       CASE WHEN ride_id IN (SELECT ride_id FROM joined_all) THEN 'update' ELSE 'insert' END AS change_kind,
       * EXCLUDE (ride_id)
FROM (SELECT * FROM wanted EXCEPT SELECT * FROM joined_all)
