-- uses: moves, prices
-- Each ledger is folded trade by trade into [held, cost, sold, proceeds, sold cost, excess].
WITH ledgers AS (
    SELECT usuario_id, moves.ticker,
           list([moves.change, close] ORDER BY moves.day, moves.line_id) AS trades
    FROM moves ASOF JOIN prices ON prices.ticker = moves.ticker AND moves.day >= prices.day
    GROUP BY ALL
), folded AS (
    SELECT *, list_reduce(trades, lambda book, t:
        CASE WHEN t[1] > 0
             THEN [book[1] + t[1], (book[1] * book[2] + t[1] * t[2]) / (book[1] + t[1])] || book[3:]
             ELSE [greatest(book[1] + t[1], 0), book[2], book[3] + least(book[1], -t[1]),
                   book[4] + least(book[1], -t[1]) * t[2],
                   book[5] + least(book[1], -t[1]) * book[2],
                   book[6] + greatest(-t[1] - book[1], 0)] END,
        [0, 0, 0, 0, 0, 0]::DOUBLE[]) AS totals
    FROM ledgers
)
SELECT usuario_id, ticker, totals[1]::BIGINT AS held,
       CASE WHEN totals[1] > 0 THEN totals[2] END AS average_cost, totals[3]::BIGINT AS sold,
       totals[4] AS proceeds, totals[5] AS sold_cost, totals[6]::BIGINT AS excess
FROM folded
