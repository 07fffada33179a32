-- The trailing statistics as of each portfolio's last aligned date.
SELECT * FROM trailing_statistics_backfill
QUALIFY as_of = max(as_of) OVER (PARTITION BY portfolio_id)
