-- uses: price_sentiment_panel
SELECT ticker, date, n_news, avg(n_news) OVER earlier AS baseline,
       net_sentiment, vol_z_20, ret_fwd_5d,
       avg(ret_fwd_5d) OVER (PARTITION BY date) AS market_fwd_5d,
       ret_fwd_5d - market_fwd_5d AS excess_fwd_5d
FROM price_sentiment_panel
WINDOW earlier AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier = 20 AND n_news >= 5 AND 20 * n_news >= 3 * sum(n_news) OVER earlier
