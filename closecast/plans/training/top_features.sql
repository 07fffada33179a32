-- The 168 features that correlate most with the label. Near ties rank as their strongest member.
SELECT portfolio_id,
       CAST(row_number() OVER (
           PARTITION BY portfolio_id ORDER BY tied_with DESC NULLS LAST, ordinal
       ) AS INTEGER) AS feature_rank,
       ordinal, feature, abs_corr
FROM (
    SELECT *, abs(correlation) AS abs_corr,
           max(abs(correlation)) OVER (
               PARTITION BY portfolio_id ORDER BY abs(correlation)
               RANGE BETWEEN CURRENT ROW AND 1e-12 FOLLOWING
           ) AS tied_with
    FROM label_correlations
)
QUALIFY feature_rank <= 168
