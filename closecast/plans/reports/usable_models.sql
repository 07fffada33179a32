-- The saved models whose every input has a coefficient and is in the manifest.
SELECT * FROM saved_models
WHERE portfolio_id NOT IN (
    SELECT portfolio_id FROM model_inputs WHERE ordinal IS NULL OR coefficient IS NULL
)
