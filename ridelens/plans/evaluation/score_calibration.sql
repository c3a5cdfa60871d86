SELECT model_version, least(floor(10 * probability[1]), 9)::INT AS band,
       count(*) AS n_scored,
       count(*) FILTER (star_rating <= 4) AS n_low,
       avg(probability[1]) AS mean_score,
       n_low / n_scored AS low_share
FROM ride_scores
WHERE star_rating IS NOT NULL AND probability[1] BETWEEN 0 AND 1
GROUP BY 1, 2
