SELECT (row_number() OVER (ORDER BY count(*) DESC, term) - 1)::INT AS term_index, term, count(*) AS n_occurrences
FROM (SELECT unnest(regexp_extract_all(lower(coalesce(review, '')), '[a-z0-9_]+')) AS term FROM ride_reviews)
WHERE term NOT IN (SELECT word FROM stop_words)
GROUP BY term
QUALIFY term_index < 10
