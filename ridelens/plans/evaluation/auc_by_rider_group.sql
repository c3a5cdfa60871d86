-- The area is the Mann-Whitney statistic: the low rows' rank sum, less its minimum, over the number of pairs.
WITH pairs AS (
    SELECT model_version, student, sex, probability[1] AS score, star_rating <= 4 AS low
    FROM ride_scores
    LEFT JOIN (SELECT DISTINCT id AS ride_id, rider_id FROM rides) USING (ride_id)
    LEFT JOIN riders ON rider_id = riders.id
    WHERE star_rating IS NOT NULL AND isfinite(probability[1])
),
ranked AS (
    SELECT *, (rank() OVER ascending + count(*) OVER ascending) / 2 AS mid_rank
    FROM pairs
    WINDOW ascending AS (PARTITION BY model_version, student, sex ORDER BY score)
)
SELECT model_version, student, sex, count(*) FILTER (low) AS n_low, count(*) FILTER (NOT low) AS n_high,
       (sum(mid_rank) FILTER (low) - n_low * (n_low + 1) / 2) / nullif(n_low * n_high, 0) AS auc
FROM ranked
GROUP BY model_version, student, sex
