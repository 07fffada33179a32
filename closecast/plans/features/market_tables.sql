-- The price table beside the model table.
SELECT portfolio_id, trade_date, open_price, high_price, low_price, close_price, volume,
       target, features
FROM price_table LEFT JOIN model_table USING (portfolio_id, trade_date)
