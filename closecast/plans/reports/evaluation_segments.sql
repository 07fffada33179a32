-- The rows, rises and dates of each segment.
SELECT portfolio_id, segment, count(*) FILTER (inside) AS n_rows,
       count(*) FILTER (inside AND target = 1) AS rises,
       min(trade_date) FILTER (inside) AS first_date, max(trade_date) FILTER (inside) AS last_date
FROM segment_rows GROUP BY portfolio_id, segment
