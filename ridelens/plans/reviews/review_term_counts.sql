WITH reviews AS MATERIALIZED (SELECT *, row_number() OVER () AS review_no FROM ride_reviews),
uses AS (SELECT review_no, unnest(regexp_extract_all(lower(coalesce(review, '')), '[a-z0-9_]+')) AS term FROM reviews),
vocabulary AS (
    SELECT term, (row_number() OVER (ORDER BY count(*) DESC, term) - 1)::INT AS term_index
    FROM uses
    GROUP BY term
    QUALIFY term_index < 10
),
counts AS (SELECT review_no, term_index, term, count(*) AS n FROM uses JOIN vocabulary USING (term) GROUP BY ALL)
SELECT ride_id, term_index, term, coalesce(n, 0)::INT AS n_occurrences
FROM reviews LEFT JOIN counts USING (review_no)
