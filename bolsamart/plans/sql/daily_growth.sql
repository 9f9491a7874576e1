-- uses: prices, quote_days
SELECT today.ticker, today.day, base.sector, base.market_cap, today.close / base.close AS growth
FROM prices AS today
JOIN quote_days USING (day)
JOIN prices AS base ON base.ticker = today.ticker AND base.day = previous_day
