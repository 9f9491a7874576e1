-- uses: moves
SELECT ticker, date_trunc('week', day)::DATE AS week_start,
       count(*) FILTER (NOT is_sale) AS purchases,
       count(*) FILTER (is_sale) AS sales,
       coalesce(sum(shares) FILTER (NOT is_sale), 0)::BIGINT AS bought,
       coalesce(sum(shares) FILTER (is_sale), 0)::BIGINT AS sold
FROM moves
GROUP BY ALL
