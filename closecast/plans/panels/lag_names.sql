-- The number and name of each of a portfolio's 75 lags.
SELECT portfolio_id, symbol, measure, column_name || '_L' || k AS feature,
       CAST(15 * slot + 3 * list_position(['Open', 'High', 'Low', 'Close', 'Volume'], measure)
            + k - 4 AS INTEGER) AS lag_no
FROM (SELECT *, unnest([1, 2, 3]) AS k FROM panel_column_names)
