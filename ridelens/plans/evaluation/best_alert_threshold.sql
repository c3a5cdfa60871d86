WITH pairs AS (
    SELECT model_version, probability[1] AS score, star_rating <= 4 AS low
    FROM ride_scores
    WHERE star_rating IS NOT NULL AND isfinite(probability[1])
),
steps AS (
    SELECT DISTINCT model_version, score AS threshold,
           count(*) FILTER (low) OVER at_or_above AS tp,
           count(*) FILTER (NOT low) OVER at_or_above AS fp,
           count(*) FILTER (low) OVER (PARTITION BY model_version) AS n_low,
           count(*) FILTER (NOT low) OVER (PARTITION BY model_version) AS n_high
    FROM pairs
    WINDOW at_or_above AS (PARTITION BY model_version ORDER BY score DESC)
)
SELECT model_version, threshold, tp, fp, n_low - tp AS fn, 2 * tp / (2 * tp + fp + fn) AS f1
FROM steps
QUALIFY row_number() OVER (PARTITION BY model_version ORDER BY f1 DESC, threshold DESC) = 1
