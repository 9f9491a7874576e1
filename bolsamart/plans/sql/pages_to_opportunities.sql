-- uses: extract_fundamentals_pages, extract_quote_payloads
WITH quote AS (
    SELECT DISTINCT ON (stock, extracted_date) stock AS papel, extracted_date, close
    FROM extract_quote_payloads
    ORDER BY page_no, row_no
), typed AS (
    SELECT extracted_date, page_no, row_no, papel, coalesce(cotacao, close)::FLOAT AS cotacao,
           COLUMNS('^(p_vp|ev_ebit|p_l|liq2meses)$')::FLOAT,
           TRY_CAST(replace(regexp_extract(
               regexp_replace(COLUMNS('^(divyield|roic|cresc_rec5a)$'), '[.%]', '', 'g'),
               '^ *([+-]?[0-9]+(,[0-9]+)?) *$', 1), ',', '.') AS FLOAT) / 100 AS "\1"
    FROM extract_fundamentals_pages LEFT JOIN quote USING (papel, extracted_date)
)
SELECT DISTINCT ON (papel, cotacao, p_vp, divyield, ev_ebit, roic, p_l)
       extracted_date, page_no, row_no, papel AS ticker, cotacao, p_vp, divyield AS dividend_yield,
       ev_ebit, roic, p_l
FROM typed
WHERE COLUMNS('^(cotacao|ev_ebit|p_l|cresc_rec5a)$') > 0
  AND liq2meses > 100000 AND p_vp < 1 AND roic > 0.1::FLOAT
ORDER BY extracted_date, page_no, row_no
