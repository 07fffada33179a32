-- One row per input of each saved model, with its first place in the manifest.
SELECT *
FROM (
    SELECT portfolio_id, CAST(generate_subscripts(features, 1) AS INTEGER) AS input_no,
           unnest(features) AS feature, unnest(coefficients) AS coefficient
    FROM saved_models
)
LEFT JOIN (
    SELECT portfolio_id, feature, min(ordinal) AS ordinal FROM saved_manifests
    WHERE feature <> 'Target' GROUP BY ALL
) USING (portfolio_id, feature)
