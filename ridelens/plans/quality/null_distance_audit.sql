SELECT cancelled, count(*) AS n_rides
FROM rides
WHERE distance IS NULL
GROUP BY cancelled
