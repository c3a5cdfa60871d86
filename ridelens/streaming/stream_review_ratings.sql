SELECT DISTINCT ride_id, review, id IS NOT NULL AS ride_found, driver_id, star_rating
FROM ride_reviews LEFT JOIN rides ON ride_id = id
