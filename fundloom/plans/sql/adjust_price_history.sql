-- uses: clean_bars
WITH factors AS (
    SELECT *, CASE WHEN adj_close > 0 AND close > 0 THEN adj_close / close END AS factor
    FROM clean_bars
), steps AS (
    SELECT ticker, date, factor / lag(factor) OVER w AS ratio, lag(close) OVER w AS close_before
    FROM factors
    WHERE factor IS NOT NULL
    WINDOW w AS (PARTITION BY ticker ORDER BY date)
)
SELECT
    ticker, date, open * factor AS open, high * factor AS high, low * factor AS low,
    adj_close AS close, volume, factor, ratio,
    CASE
        WHEN round(ratio, 9) >= 1.2 THEN 'split'
        WHEN round(ratio, 9) <= 0.8 THEN 'reverse_split'
        WHEN round(ratio, 9) > 1.001 THEN 'payout'
        WHEN round(ratio, 9) < 0.999 THEN 'unexplained'
    END AS action,
    CASE WHEN action = 'payout' THEN close_before * (1 - 1 / ratio) END AS payout
FROM factors LEFT JOIN steps USING (ticker, date)
