-- uses: readable_fundamentals, first_quotes
-- The day is the earliest, which is the one alerted when all rows arrive together.
WITH typed AS (
    SELECT ticker, day, coalesce(cotacao, close)::FLOAT AS cotacao,
           COLUMNS('^(p_vp|ev_ebit|p_l|liq2meses)$')::FLOAT,
           COLUMNS('^(divyield|roic|cresc_rec5a)$')::FLOAT / 100 AS "\1"
    FROM readable_fundamentals LEFT JOIN first_quotes USING (ticker, day)
    WHERE ticker IS NOT NULL
)
SELECT ticker, cotacao, p_vp, divyield AS dividend_yield, ev_ebit, roic, p_l, min(day) AS day
FROM typed
WHERE COLUMNS('^(cotacao|ev_ebit|p_l|cresc_rec5a)$') > 0
  AND liq2meses > 100000 AND p_vp < 1 AND roic > 0.1::FLOAT
GROUP BY ALL
