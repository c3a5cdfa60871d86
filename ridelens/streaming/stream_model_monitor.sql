SELECT model_version, scored_at::DATE AS score_date, count(*) AS n_scored,
       count(*) FILTER (star_rating > 4 AND prediction = 1) AS tp,
       count(*) FILTER (star_rating <= 4 AND prediction = 0) AS tn,
       count(*) FILTER (star_rating <= 4 AND prediction = 1) AS fp,
       count(*) FILTER (star_rating > 4 AND prediction = 0) AS fn,
       sqrt(avg((predicted_rating - star_rating) ** 2) FILTER (isfinite(predicted_rating))) AS rmse
FROM (SELECT DISTINCT ON (model_version, ride_id) * FROM ride_scores)
GROUP BY 1, 2
