SELECT model_version, vehicle_make, count(*) AS n_scored,
       avg(predicted_rating - star_rating) AS mean_error,
       sqrt(avg((predicted_rating - star_rating) ** 2)) AS rmse
FROM ride_scores
LEFT JOIN (SELECT DISTINCT id AS ride_id, driver_id FROM rides) USING (ride_id)
LEFT JOIN drivers ON driver_id = drivers.id
WHERE star_rating IS NOT NULL AND isfinite(predicted_rating)
GROUP BY ALL
