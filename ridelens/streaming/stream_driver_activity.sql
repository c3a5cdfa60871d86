SELECT drivers.id AS driver_id,
       count(once.id) = 0 AS inactive,
       count(once.id) AS n_rides,
       min(date_time) AS first_ride,
       max(date_time) AS last_ride,
       count(star_rating) FILTER (NOT cancelled) AS n_rated,
       avg(star_rating) FILTER (NOT cancelled) AS mean_rating
FROM drivers LEFT JOIN (SELECT DISTINCT * FROM rides) AS once ON once.driver_id = drivers.id
GROUP BY drivers.id
