-- uses: extract_workbook_trades, gold_fact_indicators
WITH price AS (
    SELECT DISTINCT ON (ticker, data) ticker, data AS data_movimentacao, cotacao
    FROM gold_fact_indicators AS indicator JOIN silver_calendar ON silver_calendar.id = tempo_id
    ORDER BY indicator.id
)
SELECT usuario_id, row_no, ticker, data_movimentacao,
       quantidade::BIGINT * CASE tipo_negociacao WHEN 'venda' THEN -1 ELSE 1 END AS quantidade,
       cotacao, cotacao * trade.quantidade::FLOAT AS valor_total
FROM extract_workbook_trades AS trade LEFT JOIN price USING (ticker, data_movimentacao)
