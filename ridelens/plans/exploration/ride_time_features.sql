SELECT rides.id AS ride_id, rider_id, student, sex,
       CASE WHEN hour(date_time) BETWEEN 6 AND 12 THEN 'morning'
            WHEN hour(date_time) BETWEEN 13 AND 18 THEN 'afternoon'
            WHEN hour(date_time) BETWEEN 19 AND 23 THEN 'evening'
            ELSE 'midnight' END AS day_part,
       (dayofweek(date_time) + 1)::INT AS day_of_week,
       month(date_time)::INT AS month_of_year
FROM rides JOIN riders ON rider_id = riders.id
