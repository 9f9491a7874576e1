-- uses: gold_fact_indicators
SELECT * FROM gold_fact_indicators
WHERE COLUMNS('^(cotacao|ev_ebit|p_l|cres_rec_5a)$') > 0
  AND liquidez_2_meses > 100000 AND p_vp < 1 AND roic > 0.1::FLOAT
