SELECT ride_id, 2024 - year(driver_birth_date) - (strftime(driver_birth_date, '%m-%d') > '05-01')::INT AS age
FROM joined_all
WHERE NOT cancelled
