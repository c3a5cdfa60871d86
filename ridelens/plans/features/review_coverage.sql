SELECT review IS NOT NULL AS reviewed, count(*) AS n_rides
FROM joined_all
GROUP BY ALL
