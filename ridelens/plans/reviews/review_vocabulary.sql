WITH uses AS (
    SELECT review_no, unnest(regexp_extract_all(lower(coalesce(review, '')), '[a-z0-9_]+')) AS term
    FROM (SELECT *, row_number() OVER () AS review_no FROM ride_reviews)
),
eligible AS (
    SELECT 'all' AS vocabulary, * FROM uses
    UNION ALL
    SELECT 'content', * FROM uses WHERE term NOT IN (SELECT word FROM stop_words)
)
SELECT vocabulary,
       (row_number() OVER (PARTITION BY vocabulary ORDER BY count(*) DESC, term) - 1)::INT AS term_index,
       term, count(*) AS n_occurrences, count(DISTINCT review_no) AS n_reviews
FROM eligible
GROUP BY vocabulary, term
QUALIFY term_index < 10
