WITH pairs AS (
    SELECT star_rating, regexp_extract_all(lower(coalesce(review, '')), '[a-z0-9_]+') AS words
    FROM ride_reviews LEFT JOIN rides ON ride_id = id
),
vocabulary AS (
    SELECT term, (row_number() OVER (ORDER BY count(*) DESC, term) - 1)::INT AS term_index
    FROM (SELECT unnest(words) AS term FROM pairs)
    WHERE term NOT IN (SELECT word FROM stop_words)
    GROUP BY term
    QUALIFY term_index < 10
),
probes AS (SELECT star_rating, words, unnest((SELECT list(term) FROM vocabulary)) AS term FROM pairs)
SELECT term_index, term,
       list_contains(words, term) AS contains_word,
       count(star_rating) AS n_rated,
       avg(star_rating) AS mean_rating
FROM probes JOIN vocabulary USING (term)
GROUP BY 1, 2, 3
