-- uses: screen_filter
SELECT * EXCLUDE (liquidez_2_meses, cres_rec_5a)
FROM screen_filter
WHERE id IN (
    SELECT min(id) FROM screen_filter
    GROUP BY ticker, cotacao, p_vp, dividend_yield, ev_ebit, roic, p_l)
