-- uses: build_technical_features, point_in_time_sentiment
WITH grid AS (
    SELECT *, CASE WHEN adj_close > 0 THEN adj_close END AS price,
           price IS NOT NULL AND (strategy = 'all' OR trend_20_50_up = 1)
           AND (strategy <> 'trend_news' OR net_72h IS NULL OR net_72h > -1e-9) AS picked
    FROM (VALUES ('all'), ('trend'), ('trend_news')) AS strategies (strategy)
    CROSS JOIN (SELECT DISTINCT date FROM daily_bars)
    CROSS JOIN (SELECT DISTINCT ticker FROM daily_bars)
    LEFT JOIN build_technical_features USING (ticker, date)
    LEFT JOIN point_in_time_sentiment USING (ticker, date)
), weights AS (
    SELECT *, if(picked, 1 / sum(picked::INT) OVER (PARTITION BY strategy, date), 0) AS weight
    FROM grid
), changes AS (
    SELECT *, lag(weight) OVER fund * (price / lag(price) OVER fund - 1) AS gain,
           abs(weight - lag(weight, 1, 0) OVER fund) AS traded
    FROM weights WINDOW fund AS (PARTITION BY strategy, ticker ORDER BY date)
), sessions AS (
    SELECT strategy, date, count(*) FILTER (picked) AS n_held,
           coalesce(sum(gain), 0) AS gross_return, sum(traded) AS turnover,
           gross_return - 0.0005 * turnover AS net_return,
           product(1 + net_return) OVER (PARTITION BY strategy ORDER BY date) AS equity
    FROM changes GROUP BY strategy, date
)
SELECT *,
       equity / greatest(max(equity) OVER (PARTITION BY strategy ORDER BY date), 1) - 1 AS drawdown
FROM sessions
