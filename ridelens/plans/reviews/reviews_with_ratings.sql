SELECT ride_id, review, star_rating
FROM ride_reviews LEFT JOIN rides ON ride_id = id
