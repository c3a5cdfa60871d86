WITH student_rides AS (
    SELECT sex, date_time
    FROM rides JOIN riders ON rider_id = riders.id
    WHERE student AND sex IS NOT NULL
),
placed AS (
    SELECT 'rating_by_make' AS section, star_rating::VARCHAR AS row_value, vehicle_make AS column_value
    FROM rides JOIN drivers ON driver_id = drivers.id
    UNION ALL
    SELECT 'null_distance', cancelled::VARCHAR, NULL FROM rides WHERE distance IS NULL
    UNION ALL
    SELECT 'student_month', sex, month(date_time)::VARCHAR FROM student_rides
    UNION ALL
    SELECT 'student_weekday', sex, (dayofweek(date_time) + 1)::VARCHAR FROM student_rides
    UNION ALL
    SELECT 'student_day_part', sex,
           CASE WHEN hour(date_time) BETWEEN 6 AND 12 THEN 'morning'
                WHEN hour(date_time) BETWEEN 13 AND 18 THEN 'afternoon'
                WHEN hour(date_time) BETWEEN 19 AND 23 THEN 'evening'
                ELSE 'midnight' END
    FROM student_rides
)
SELECT section, row_value, column_value, count(*) AS n FROM placed GROUP BY ALL
UNION ALL
SELECT 'inactive_drivers', NULL, NULL, count(*) FROM (SELECT id FROM drivers EXCEPT SELECT driver_id FROM rides)
