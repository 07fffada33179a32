-- What each input adds to the latest margin.
SELECT portfolio_id, input_no, forecast_date, feature, value AS feature_value, coefficient,
       coefficient * value AS contribution,
       CAST(row_number() OVER (
           PARTITION BY portfolio_id ORDER BY abs(coefficient * value) DESC, input_no
       ) AS INTEGER) AS impact_rank
FROM latest_forecast JOIN input_values USING (portfolio_id)
WHERE trade_date = forecast_date
