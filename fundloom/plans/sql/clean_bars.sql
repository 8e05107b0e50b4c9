SELECT date, ticker,
       CASE WHEN isfinite(COLUMNS(['open', 'high', 'low', 'close', 'adj_close', 'volume']))
            THEN COLUMNS(['open', 'high', 'low', 'close', 'adj_close', 'volume']) END
FROM daily_bars
