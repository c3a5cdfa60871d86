WITH completed AS (SELECT * FROM joined_all WHERE NOT cancelled),
described AS (
    SELECT star_rating, 'reviewed' AS feature, (review IS NOT NULL)::INT::VARCHAR AS feature_value FROM completed
    UNION ALL
    SELECT star_rating, 'age',
           (2024 - year(driver_birth_date) - (strftime(driver_birth_date, '%m-%d') > '05-01')::INT)::VARCHAR
    FROM completed
    UNION ALL
    SELECT star_rating, 'driver_median_income', (floor(driver_median_income / 10000)::BIGINT * 10000)::VARCHAR
    FROM completed
    UNION ALL
    SELECT star_rating, 'vehicle_year', vehicle_year::VARCHAR FROM completed
    UNION ALL
    SELECT star_rating, 'vehicle_color', vehicle_color FROM completed
    UNION ALL
    SELECT star_rating, 'vehicle_make', vehicle_make FROM completed
)
SELECT feature, feature_value,
       count(star_rating) AS n_rated, avg(star_rating) AS mean_rating, stddev_samp(star_rating) AS stddev_rating
FROM described
GROUP BY ALL
