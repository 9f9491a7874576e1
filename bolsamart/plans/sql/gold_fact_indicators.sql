-- uses: silver_fundamentals, silver_quotes, silver_calendar
WITH quote AS (SELECT DISTINCT ON (ticker, extracted_date) * FROM silver_quotes ORDER BY id)
SELECT own.id, (SELECT id FROM silver_calendar WHERE data = extracted_date) AS tempo_id,
       quote.id AS acao_id, ticker, coalesce(cotacao, close) AS cotacao, p_vp, dividend_yield,
       ev_ebit, roic, p_l, liquidez_2_meses, cres_rec_5a
FROM silver_fundamentals AS own LEFT JOIN quote USING (ticker, extracted_date)
