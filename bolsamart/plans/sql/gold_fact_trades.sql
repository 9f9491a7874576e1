-- uses: silver_trades, gold_fact_indicators, gold_dim_trade_types
WITH indicator AS (SELECT DISTINCT ON (ticker, tempo_id) * FROM gold_fact_indicators ORDER BY id),
dates AS (SELECT id AS tempo_id, data AS data_movimentacao FROM silver_calendar)
SELECT trade.id, usuario_id, acao_id, tempo_id, kind.id AS tipo_id, ticker,
       quantidade::BIGINT * CASE tipo_negociacao WHEN 'venda' THEN -1 ELSE 1 END AS quantidade,
       cotacao * trade.quantidade::FLOAT AS valor_total,
       indicator.* EXCLUDE (id, tempo_id, acao_id, ticker)
FROM silver_trades AS trade
LEFT JOIN gold_dim_trade_types AS kind USING (tipo_ativo, tipo_acao, tipo_negociacao)
LEFT JOIN dates USING (data_movimentacao)
LEFT JOIN indicator USING (ticker, tempo_id)
