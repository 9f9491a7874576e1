-- uses: daily_growth
WITH most_traded AS (
    SELECT ticker FROM bronze_trades WHERE ticker IN (SELECT ticker FROM prices)
    GROUP BY ticker ORDER BY count(*) DESC, ticker LIMIT 50
), changes AS (
    SELECT ticker, day, ln(growth) AS change FROM daily_growth JOIN most_traded USING (ticker)
)
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS days,
       CASE WHEN count(DISTINCT a.change) > 1 AND count(DISTINCT b.change) > 1
            THEN corr(a.change, b.change) END AS correlation
FROM changes AS a JOIN changes AS b ON a.day = b.day AND a.ticker < b.ticker
GROUP BY ALL
HAVING days >= 20
