-- Each model table row of a portfolio with a model, once for every segment.
SELECT portfolio_id, trade_date, target, unnest(['train', 'test', 'test_to_date']) AS segment,
       unnest([
           row_no < train_rows, row_no >= train_rows AND row_no < total_rows, row_no >= train_rows
       ]) AS inside
FROM model_table JOIN saved_models USING (portfolio_id)
