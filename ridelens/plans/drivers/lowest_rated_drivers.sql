WITH qualified AS (
    SELECT vehicle_make, driver_id, count(*) AS n_rated, avg(star_rating) AS mean_rating
    FROM (SELECT DISTINCT * FROM rides) JOIN drivers ON driver_id = drivers.id
    WHERE NOT cancelled AND star_rating IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 10
)
SELECT vehicle_make,
       row_number() OVER (PARTITION BY vehicle_make ORDER BY mean_rating, n_rated DESC, driver_id)::INT AS place,
       driver_id, n_rated, mean_rating
FROM qualified
QUALIFY place <= 10
