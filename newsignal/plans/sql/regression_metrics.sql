-- Logged impact vs probability-implied impact per model version.
WITH p AS (SELECT DISTINCT * FROM prediction_log WHERE probabilities IS NOT NULL AND impact_score IS NOT NULL),
r AS (SELECT model_version, (probabilities[3] - probabilities[1] + 1) * 50 AS y, least(greatest(impact_score, 0), 100) AS f FROM p)
SELECT model_version, count(*) AS n, avg((y - f) ^ 2) AS mse, sqrt(avg((y - f) ^ 2)) AS rmse, avg(abs(y - f)) AS mae,
  CASE WHEN var_pop(y) > 0 THEN 1 - sum((y - f) ^ 2) / (var_pop(y) * count(*)) END AS r2
FROM r GROUP BY model_version
