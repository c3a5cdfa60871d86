SELECT model_version, count(*) AS n_scored,
       sqrt(avg((predicted_rating - star_rating) ** 2)) AS rmse,
       CASE WHEN count(DISTINCT star_rating) > 1
            THEN 1 - avg((predicted_rating - star_rating) ** 2) / var_pop(star_rating) END AS r2
FROM ride_scores
WHERE star_rating IS NOT NULL AND isfinite(predicted_rating)
GROUP BY model_version
