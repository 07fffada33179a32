-- One row per panel cell; a series is 5 * slot + measure.
SELECT portfolio_id, trade_date, 5 * slot + unnest([0, 1, 2, 3, 4]) AS series,
       unnest([open_price, high_price, low_price, close_price, volume]) AS value
FROM slot_bars WHERE slots_present = 5
