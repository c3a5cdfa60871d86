SELECT (review IS NOT NULL)::INT AS reviewed,
       count(star_rating) AS n_rated, avg(star_rating) AS mean_rating, stddev_samp(star_rating) AS stddev_rating
FROM joined_all
WHERE NOT cancelled
GROUP BY ALL
