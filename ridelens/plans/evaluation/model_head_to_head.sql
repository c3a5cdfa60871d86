WITH scored AS (
    SELECT DISTINCT model_version, ride_id, star_rating, probability[1] AS score
    FROM ride_scores
    WHERE star_rating IS NOT NULL AND isfinite(probability[1])
),
shared AS (
    SELECT a.model_version AS model_a, b.model_version AS model_b, ride_id, star_rating <= 4 AS is_low,
           a.score AS score_a, b.score AS score_b
    FROM scored AS a JOIN scored AS b USING (ride_id, star_rating)
    WHERE a.model_version < b.model_version
),
placed AS (
    SELECT own.model_a, own.model_b, own.is_low,
           avg(CASE WHEN own.score_a = other.score_a THEN 0.5::DOUBLE
                    ELSE ((own.score_a > other.score_a) = own.is_low)::INT END) AS under_a,
           avg(CASE WHEN own.score_b = other.score_b THEN 0.5::DOUBLE
                    ELSE ((own.score_b > other.score_b) = own.is_low)::INT END) AS under_b
    FROM shared AS own
    LEFT JOIN shared AS other
           ON own.model_a = other.model_a AND own.model_b = other.model_b AND own.is_low = (NOT other.is_low)
    GROUP BY own.model_a, own.model_b, own.is_low, own.ride_id
)
SELECT model_a, model_b, count(*) FILTER (is_low) AS n_low, count(*) FILTER (NOT is_low) AS n_high,
       avg(under_a) AS auc_a, avg(under_b) AS auc_b,
       sqrt(var_samp(under_a - under_b) FILTER (is_low) / n_low
            + var_samp(under_a - under_b) FILTER (NOT is_low) / n_high) AS gap_std_error
FROM placed
GROUP BY model_a, model_b
