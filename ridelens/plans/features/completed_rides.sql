SELECT count(*) FILTER (cancelled IS FALSE) AS n_completed, count(*) FILTER (cancelled IS NOT FALSE) AS n_dropped
FROM joined_all
