-- Where saved scalers, manifests and models do not fit.
WITH problems(portfolio_id, problem, feature) AS (
    SELECT portfolio_id, 'no_scaler', ''
    FROM portfolios ANTI JOIN saved_scalers USING (portfolio_id)
    UNION
    SELECT portfolio_id, 'no_manifest', ''
    FROM portfolios ANTI JOIN saved_manifests USING (portfolio_id)
    UNION
    SELECT portfolio_id, 'no_model', '' FROM portfolios ANTI JOIN saved_models USING (portfolio_id)
    UNION
    SELECT portfolio_id, 'label_not_first', '' FROM saved_manifests
    GROUP BY portfolio_id HAVING arg_min(feature, ordinal) <> 'Target'
    UNION
    SELECT portfolio_id, 'broken_model', '' FROM model_inputs
    WHERE feature IS NULL OR coefficient IS NULL
    UNION
    SELECT portfolio_id, 'missing_scaler', feature
    FROM lag_names ANTI JOIN saved_scalers USING (portfolio_id, feature)
    WHERE portfolio_id IN (SELECT portfolio_id FROM saved_scalers)
    UNION
    SELECT portfolio_id, 'unknown_feature', feature FROM manifest_entries WHERE kind = 'unknown'
    UNION
    SELECT portfolio_id, 'not_in_manifest', feature FROM model_inputs
    WHERE feature IS NOT NULL AND ordinal IS NULL
      AND portfolio_id IN (SELECT portfolio_id FROM saved_manifests)
)
SELECT * FROM problems SEMI JOIN portfolios USING (portfolio_id)
