WITH rated AS (
    SELECT review, star_rating
    FROM ride_reviews JOIN (SELECT DISTINCT * FROM rides) ON ride_id = id
    WHERE star_rating IS NOT NULL
),
uses AS (
    SELECT star_rating, unnest(list_distinct(regexp_extract_all(lower(coalesce(review, '')), '[a-z0-9_]+'))) AS term
    FROM rated
)
SELECT term, count(*) AS n_with, avg(star_rating) AS mean_with,
       (SELECT count(*) FROM rated) - count(*) AS n_without,
       ((SELECT sum(star_rating) FROM rated) - sum(star_rating))
           / nullif((SELECT count(*) FROM rated) - count(*), 0) AS mean_without
FROM uses
WHERE term NOT IN (SELECT word FROM stop_words)
GROUP BY term
