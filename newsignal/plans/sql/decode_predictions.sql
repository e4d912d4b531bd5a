-- Arg-max label and confidence of logged probabilities.
WITH p AS (SELECT DISTINCT * FROM prediction_log),
d AS (SELECT news_id, model_version, predicted_sentiment,
        ['NEGATIVE','NEUTRAL','POSITIVE'][list_position(probabilities, list_max(probabilities))] AS decoded_label,
        list_max(probabilities) AS confidence FROM p)
SELECT news_id, model_version, decoded_label, confidence, decoded_label = predicted_sentiment AS agrees FROM d
