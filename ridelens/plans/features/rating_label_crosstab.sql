SELECT star_rating,
       count(*) FILTER (star_rating <= 4 OR star_rating IS NULL) AS n_low,
       count(*) FILTER (star_rating > 4) AS n_high
FROM joined_all
WHERE NOT cancelled
GROUP BY star_rating
