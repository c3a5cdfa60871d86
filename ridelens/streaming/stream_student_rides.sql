SELECT date_time::DATE - dayofweek(date_time)::INT AS week_start, sex,
       CASE WHEN hour(date_time) BETWEEN 6 AND 12 THEN 'morning'
            WHEN hour(date_time) BETWEEN 13 AND 18 THEN 'afternoon'
            WHEN hour(date_time) BETWEEN 19 AND 23 THEN 'evening'
            ELSE 'midnight' END AS day_part,
       count(DISTINCT rides.id) AS n_rides
FROM rides JOIN riders ON rider_id = riders.id
WHERE student AND sex IS NOT NULL AND date_time IS NOT NULL
GROUP BY ALL
