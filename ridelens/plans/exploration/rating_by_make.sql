WITH cells AS (
    SELECT star_rating, vehicle_make, count(*) AS n_rides
    FROM rides JOIN drivers ON driver_id = drivers.id
    GROUP BY ALL
),
grid AS (
    SELECT star_rating, unnest((SELECT list(DISTINCT vehicle_make) FROM cells)) AS vehicle_make
    FROM (SELECT DISTINCT star_rating FROM cells)
)
SELECT grid.star_rating, grid.vehicle_make, n_rides
FROM grid LEFT JOIN cells
  ON grid.star_rating IS NOT DISTINCT FROM cells.star_rating
 AND grid.vehicle_make IS NOT DISTINCT FROM cells.vehicle_make
