-- How the model table differs from what it was at the cutoff.
SELECT portfolio_id, trade_date,
       CASE WHEN o.target IS NULL THEN 'insert'
            WHEN n.target IS NULL THEN 'delete'
            ELSE 'update' END AS action,
       n.target, n.features
FROM model_table n FULL JOIN model_table_before_cutoff o USING (portfolio_id, trade_date)
WHERE n.target IS DISTINCT FROM o.target OR n.features IS DISTINCT FROM o.features
