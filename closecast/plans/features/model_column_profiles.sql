-- The label and each distinct feature name of the model table, summed up over its rows.
SELECT portfolio_id, column_name,
       CAST(row_number() OVER (PARTITION BY portfolio_id ORDER BY ordinal NULLS FIRST) AS INT) AS column_no,
       count(*) AS n_rows, avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value,
       max(trade_date) AS last_date, arg_max(value, trade_date) AS latest_value
FROM (
    SELECT portfolio_id, 'Target' AS column_name, NULL AS ordinal, trade_date, target AS value
    FROM model_table
    UNION ALL
    SELECT portfolio_id, column_name, ordinal, trade_date, value
    FROM feature_values
    SEMI JOIN model_table USING (portfolio_id, trade_date)
    JOIN (
        SELECT portfolio_id, feature AS column_name, min(ordinal) AS ordinal
        FROM saved_manifests WHERE feature <> 'Target' GROUP BY ALL
    ) USING (portfolio_id, ordinal)
)
GROUP BY portfolio_id, column_name, ordinal
