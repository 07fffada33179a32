-- The statistics of the 30 days up to every aligned date.
SELECT d.portfolio_id, as_of, count(p.trade_date) AS n_rows,
       avg(open_price) AS avg_open,
       avg(high_price) AS avg_high,
       avg(low_price) AS avg_low,
       avg(close_price) AS avg_close,
       avg(volume) AS avg_volume,
       stddev_pop(open_price) AS std_open,
       stddev_pop(high_price) AS std_high,
       stddev_pop(low_price) AS std_low,
       stddev_pop(close_price) AS std_close,
       stddev_pop(volume) AS std_volume
FROM (SELECT portfolio_id, trade_date AS as_of FROM price_table) d
JOIN price_table p ON p.portfolio_id = d.portfolio_id AND p.trade_date BETWEEN as_of - 30 AND as_of
GROUP BY d.portfolio_id, as_of
