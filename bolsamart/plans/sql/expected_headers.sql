SELECT ['papel', 'cotação', 'p_l', 'p_vp', 'psr', 'divyield', 'p_ativo', 'p_capgiro', 'p_ebit',
        'p_ativ_circliq', 'ev_ebit', 'ev_ebitda', 'mrg_ebit', 'mrg_líq', 'liq_corr', 'roic', 'roe',
        'liq2meses', 'patrim_líq', 'dívbrut__patrim', 'cresc_rec5a']
