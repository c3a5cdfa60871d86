SELECT student,
       (dayofweek(date_time) + 1)::INT AS day_of_week,
       CASE WHEN hour(date_time) BETWEEN 6 AND 12 THEN 'morning'
            WHEN hour(date_time) BETWEEN 13 AND 18 THEN 'afternoon'
            WHEN hour(date_time) BETWEEN 19 AND 23 THEN 'evening'
            ELSE 'midnight' END AS day_part,
       count(*) AS n_rides,
       count(DISTINCT rider_id) AS n_riders,
       count(*) FILTER (cancelled) AS n_cancelled,
       avg(distance) FILTER (NOT cancelled) AS mean_distance,
       avg(star_rating) FILTER (NOT cancelled) AS mean_rating
FROM (SELECT DISTINCT * FROM rides) JOIN riders ON rider_id = riders.id
GROUP BY ALL
