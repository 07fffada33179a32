-- The bars of each accepted portfolio's slots, and how many of its slots have one on that date.
SELECT portfolio_id, trade_date, slot, symbol,
       open_price, high_price, low_price, close_price, volume,
       count(*) OVER (PARTITION BY portfolio_id, trade_date) AS slots_present
FROM portfolio_slots JOIN current_bars USING (symbol)
WHERE NOT rejected AND trade_date >= DATE '2022-01-01'
