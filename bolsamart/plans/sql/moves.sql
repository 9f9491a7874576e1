-- The trades that move a position.
SELECT line_id, usuario_id, ticker, tipo_ativo, data_movimentacao AS day,
       tipo_negociacao IS NOT DISTINCT FROM 'venda' AS is_sale,
       quantidade::BIGINT AS shares,
       CASE WHEN is_sale THEN -shares ELSE shares END AS change
FROM bronze_trades
WHERE ticker IS NOT NULL AND data_movimentacao IS NOT NULL AND quantidade > 0
