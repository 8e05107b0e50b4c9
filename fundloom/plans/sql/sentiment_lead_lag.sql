-- uses: price_sentiment_panel
WITH bars AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date) AS place
    FROM price_sentiment_panel
), pairs AS (
    SELECT news.ticker, shift_rows, news.net_sentiment AS x, later.log_ret_1d AS y
    FROM (SELECT *, unnest(range(-5, 6))::INT AS shift_rows FROM bars) AS news
    JOIN bars AS later ON later.ticker = news.ticker AND later.place = news.place + shift_rows
    WHERE x IS NOT NULL AND y IS NOT NULL
)
SELECT ticker, shift_rows, count(*) AS n_pairs,
       CASE WHEN least(stddev_samp(x), stddev_samp(y)) >= 1e-12 THEN corr(x, y) END AS correlation
FROM pairs GROUP BY ticker, shift_rows HAVING count(*) >= 10
