-- uses: kept_fundamentals
WITH narrowed AS (
    SELECT rank() OVER (ORDER BY day, run_no, line_id) AS id, ticker,
           COLUMNS(* EXCLUDE (line_id, run_no, ticker, day, _extracted_date))::FLOAT, day
    FROM kept_fundamentals
)
SELECT id, ticker, cotacao, p_l, p_vp, psr, divyield / 100 AS dividend_yield, p_ativo,
       p_capgiro AS p_capital_giro, p_ebit, p_ativ_circliq AS p_ativo_circ_liq, ev_ebit, ev_ebitda,
       mrg_ebit / 100 AS mrg_ebit, mrg_liq / 100 AS mrg_liquida, liq_corr AS liquidez_corr,
       roic / 100 AS roic, roe / 100 AS roe, liq2meses AS liquidez_2_meses,
       patrim_liq AS patrimonio_liquido, divbrut__patrim AS div_bruta_patrim,
       cresc_rec5a / 100 AS cres_rec_5a, day AS extracted_date
FROM narrowed
