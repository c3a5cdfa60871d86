SELECT row_number() OVER (ORDER BY ride_id, review NULLS FIRST)::INT AS row_no, ride_id, review,
       coalesce(array_to_string(regexp_extract_all(lower(coalesce(review, '')), '[a-z0-9_]+'), ' '), '') AS words
FROM ride_reviews
QUALIFY row_no <= 5
