SELECT date_time::DATE AS ride_date,
       count(*) FILTER (distance IS NOT NULL OR cancelled) AS n_accepted,
       count(*) FILTER (distance IS NULL AND cancelled IS NOT TRUE) AS n_quarantined,
       count(*) FILTER (cancelled) AS n_cancelled
FROM (SELECT DISTINCT * FROM rides)
GROUP BY ALL
