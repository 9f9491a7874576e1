-- uses: first_fundamentals, first_quotes
SELECT ticker, day, market_cap, liq2meses, ev_ebit, p_vp, roic,
       coalesce(cotacao, close) AS price,
       list_transform([liq2meses > 100000, price > 0, ev_ebit > 0, p_vp < 1, roic > 0.1::DOUBLE,
                       p_l > 0, cresc_rec5a > 0], lambda met: met IS TRUE) AS rules,
       NOT list_contains(rules, false) AS passes
FROM first_fundamentals LEFT JOIN first_quotes USING (ticker, day)
