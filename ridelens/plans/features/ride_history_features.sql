WITH once AS (SELECT DISTINCT * FROM rides),
accounts AS (
    SELECT 'driver' AS role, driver_id AS account, * FROM once
    UNION ALL
    SELECT 'rider', rider_id, * FROM once
),
records AS (
    SELECT own.role, own.id, own.star_rating, count(earlier.id) AS n_rides,
           count(*) FILTER (earlier.cancelled) AS n_cancelled,
           avg(earlier.star_rating) FILTER (NOT earlier.cancelled) AS mean_rating
    FROM accounts AS own
    LEFT JOIN accounts AS earlier
           ON earlier.role = own.role AND earlier.account = own.account AND earlier.date_time < own.date_time
    WHERE NOT own.cancelled
    GROUP BY ALL
)
SELECT id AS ride_id, driver.star_rating,
       driver.n_rides AS driver_rides, driver.n_cancelled AS driver_cancelled, driver.mean_rating AS driver_mean_rating,
       rider.n_rides AS rider_rides, rider.n_cancelled AS rider_cancelled, rider.mean_rating AS rider_mean_rating
FROM records AS driver JOIN records AS rider USING (id)
WHERE driver.role = 'driver' AND rider.role = 'rider'
