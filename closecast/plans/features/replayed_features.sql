-- The manifest features of each panel row.
SELECT portfolio_id, trade_date,
       coalesce(list(value ORDER BY ordinal) FILTER (kind <> 'label'), []) AS features
FROM feature_values GROUP BY portfolio_id, trade_date
