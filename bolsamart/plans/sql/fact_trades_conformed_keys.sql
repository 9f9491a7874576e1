-- uses: gold_dim_assets, gold_dim_users, gold_dim_trade_types
WITH assets AS (
    SELECT DISTINCT ON (q.ticker, day) q.ticker, day AS data_movimentacao, a.id AS asset_key
    FROM kept_quotes AS q JOIN gold_dim_assets AS a
      ON (q.ticker, q.name, q.logo, q.sector, q.type)
         IS NOT DISTINCT FROM (a.ticker, a.name, a.logo, a.sector, a.type)
    ORDER BY run_no, line_id
), people AS (
    SELECT u.id AS usuario_id, d.id AS user_key
    FROM silver_users AS u JOIN gold_dim_users AS d
      ON (u.nome, u.email) IS NOT DISTINCT FROM (d.nome, d.email)
)
SELECT line_id, asset_key, user_key,
       dense_rank() OVER (ORDER BY tipo_ativo, tipo_acao, tipo_negociacao) AS tipo_key
FROM bronze_trades
LEFT JOIN assets USING (ticker, data_movimentacao)
LEFT JOIN people USING (usuario_id)
