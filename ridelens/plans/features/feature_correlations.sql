WITH names AS (
    SELECT unnest(['age', 'driver_median_income', 'reviewed', 'star_rating', 'vehicle_year']) AS feature
),
known AS MATERIALIZED (
    UNPIVOT (
        SELECT row_number() OVER () AS row_no,
               2024 - year(driver_birth_date) - (strftime(driver_birth_date, '%m-%d') > '05-01')::INT AS age,
               driver_median_income, (review IS NOT NULL)::INT AS reviewed, star_rating, vehicle_year
        FROM joined_all
        WHERE NOT cancelled
    ) ON COLUMNS(* EXCLUDE row_no) INTO NAME feature VALUE amount
),
measured AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS n,
           CASE WHEN count(DISTINCT a.amount) > 1 AND count(DISTINCT b.amount) > 1
                THEN corr(a.amount, b.amount) END AS correlation
    FROM known AS a JOIN known AS b ON a.row_no = b.row_no AND a.feature < b.feature
    GROUP BY ALL
)
SELECT a.feature AS feature_a, b.feature AS feature_b, coalesce(n, 0) AS n_rides, correlation
FROM names AS a JOIN names AS b ON a.feature < b.feature
LEFT JOIN measured ON measured.feature_a = a.feature AND measured.feature_b = b.feature
