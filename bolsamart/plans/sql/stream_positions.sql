-- uses: moves
SELECT usuario_id, ticker, coalesce(sum(shares) FILTER (NOT is_sale), 0)::BIGINT AS bought,
       coalesce(sum(shares) FILTER (is_sale), 0)::BIGINT AS sold, sum(change)::BIGINT AS quantity,
       count(*) AS trades, max(day) AS last_date
FROM moves
GROUP BY ALL
