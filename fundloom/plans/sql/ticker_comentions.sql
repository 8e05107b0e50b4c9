WITH coverage AS (
    SELECT ticker, link, count(*) OVER (PARTITION BY ticker) AS size
    FROM news_hits WHERE link IS NOT NULL GROUP BY ticker, link
)
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS n_shared,
       a.size AS n_a, b.size AS n_b, count(*) / (a.size + b.size - count(*)) AS overlap
FROM coverage AS a JOIN coverage AS b ON a.link = b.link AND a.ticker < b.ticker
GROUP BY a.ticker, b.ticker, a.size, b.size
