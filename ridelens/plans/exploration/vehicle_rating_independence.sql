WITH observations AS (
    UNPIVOT (
        SELECT star_rating, vehicle_make, vehicle_color, vehicle_year::VARCHAR AS vehicle_year
        FROM (SELECT DISTINCT * FROM rides) JOIN drivers ON driver_id = drivers.id
        WHERE star_rating IS NOT NULL
    ) ON vehicle_make, vehicle_color, vehicle_year INTO NAME feature VALUE category
),
by_rating AS (SELECT feature, star_rating, count(*) AS rating_total FROM observations GROUP BY ALL),
by_category AS (SELECT feature, category, count(*) AS category_total FROM observations GROUP BY ALL),
filled AS (SELECT feature, star_rating, category, count(*) AS observed FROM observations GROUP BY ALL),
sizes AS (
    SELECT feature, count(*) AS n, count(DISTINCT star_rating) AS r, count(DISTINCT category) AS c
    FROM observations
    GROUP BY ALL
),
grid AS (
    SELECT feature, coalesce(observed, 0) AS observed, rating_total * category_total / n AS expected
    FROM sizes JOIN by_rating USING (feature) JOIN by_category USING (feature)
    LEFT JOIN filled USING (feature, star_rating, category)
    WHERE r > 1 AND c > 1
),
tests AS (SELECT feature, sum((observed - expected) ** 2 / expected) AS chi_square FROM grid GROUP BY ALL)
SELECT feature, coalesce(n, 0) AS n_rides, chi_square,
       CASE WHEN r > 1 AND c > 1 THEN (r - 1) * (c - 1) END AS dof,
       sqrt(chi_square / (n * (least(r, c) - 1))) AS cramers_v
FROM (VALUES ('vehicle_make'), ('vehicle_color'), ('vehicle_year')) AS features (feature)
LEFT JOIN sizes USING (feature)
LEFT JOIN tests USING (feature)
