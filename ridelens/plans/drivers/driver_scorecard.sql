SELECT drivers.id AS driver_id,
       count(once.id) AS n_rides,
       count(*) FILTER (cancelled) AS n_cancelled,
       count(*) FILTER (once.id IN (SELECT ride_id FROM ride_reviews WHERE review IS NOT NULL)) AS n_reviewed,
       count(star_rating) FILTER (NOT cancelled) AS n_rated,
       count(*) FILTER (NOT cancelled AND star_rating <= 4) AS n_low,
       avg(star_rating) FILTER (NOT cancelled) AS mean_rating,
       max(date_time) AS last_ride
FROM drivers LEFT JOIN (SELECT DISTINCT * FROM rides) AS once ON once.driver_id = drivers.id
GROUP BY drivers.id
