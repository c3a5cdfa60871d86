WITH tokenised AS (
    SELECT ride_id,
           regexp_extract_all(lower(coalesce(review, '')), '[a-z0-9_]+') AS tokens,
           (SELECT coalesce(list(word), []) FROM stop_words) AS stop_list
    FROM ride_reviews
),
filtered AS (SELECT *, list_filter(tokens, lambda token: NOT list_contains(stop_list, token)) AS kept FROM tokenised)
SELECT ride_id,
       coalesce(array_to_string(tokens, ' '), '') AS words,
       coalesce(array_to_string(kept, ' '), '') AS content_words,
       len(tokens)::INT AS n_words,
       len(kept)::INT AS n_content_words
FROM filtered
