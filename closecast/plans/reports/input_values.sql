-- The value of each model input on each panel date.
SELECT portfolio_id, trade_date, input_no, feature, value, coefficient
FROM model_inputs JOIN feature_values USING (portfolio_id, ordinal, feature)
