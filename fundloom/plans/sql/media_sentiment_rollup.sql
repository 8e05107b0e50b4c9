-- uses: scored_hits
SELECT CASE grouping(media, ticker) WHEN 0 THEN 'media_ticker' WHEN 1 THEN 'media' ELSE 'all' END
           AS grain,
       media, ticker, count(*) AS n_news,
       count(*) FILTER (finbert_label = 1) AS n_positive,
       count(*) FILTER (finbert_label = -1) AS n_negative,
       count(DISTINCT link) AS n_links, avg(net) AS net_sentiment
FROM scored_hits GROUP BY ROLLUP (media, ticker) HAVING count(*) > 0
