-- uses: screened_days
SELECT day, step::INT AS step, count(*) AS tickers, count(*) FILTER (rules[step]) AS passing,
       count(*) FILTER (NOT list_contains(rules[:step], false)) AS surviving,
       count(*) FILTER (NOT rules[step] AND len(list_filter(rules, lambda met: met)) = 6)
           AS blocked_alone
FROM (SELECT *, generate_subscripts(rules, 1) AS step FROM screened_days)
GROUP BY ALL
