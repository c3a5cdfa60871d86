WITH rated AS (
    SELECT review, star_rating
    FROM ride_reviews JOIN (SELECT DISTINCT * FROM rides) ON ride_id = id
    WHERE star_rating IS NOT NULL
),
uses AS (
    SELECT star_rating, review_no, unnest(regexp_extract_all(lower(coalesce(review, '')), '[a-z0-9_]+')) AS term
    FROM (SELECT *, row_number() OVER () AS review_no FROM rated)
)
SELECT star_rating,
       row_number() OVER (PARTITION BY star_rating ORDER BY count(*) DESC, term)::INT AS place,
       term, count(*) AS n_occurrences, count(DISTINCT review_no) AS n_reviews
FROM uses
WHERE term NOT IN (SELECT word FROM stop_words)
GROUP BY star_rating, term
QUALIFY place <= 10
