WITH counts AS (
    SELECT model_version,
           count(*) FILTER (star_rating > 4 AND prediction = 1) AS tp,
           count(*) FILTER (star_rating <= 4 AND prediction = 0) AS tn,
           count(*) FILTER (star_rating <= 4 AND prediction = 1) AS fp,
           count(*) FILTER (star_rating > 4 AND prediction = 0) AS fn
    FROM ride_scores
    WHERE star_rating IS NOT NULL AND prediction IN (0, 1)
    GROUP BY model_version
)
SELECT *,
       (tp + tn) / (tp + tn + fp + fn) AS accuracy,
       tp / nullif(tp + fp, 0) AS "precision",
       tp / nullif(tp + fn, 0) AS recall,
       2 * "precision" * recall / nullif("precision" + recall, 0) AS f1,
       (recall + tn / nullif(tn + fp, 0)) / 2 AS hard_auc
FROM counts
