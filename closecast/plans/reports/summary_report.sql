-- The published statistics as a row of means and a row of deviations.
SELECT portfolio_id, 'Promedio' AS statistic, avg_open AS open_price, avg_high AS high_price,
       avg_low AS low_price, avg_close AS close_price, avg_volume AS volume
FROM published_statistics
UNION ALL
SELECT portfolio_id, 'Desviación Estandar', std_open, std_high, std_low, std_close, std_volume
FROM published_statistics
