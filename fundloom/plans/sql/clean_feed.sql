SELECT bar_id, fetched_at, date, ticker,
       CASE WHEN isfinite(COLUMNS(['open', 'high', 'low', 'close', 'volume']))
            THEN COLUMNS(['open', 'high', 'low', 'close', 'volume']) END
FROM bar_feed
WHERE ticker IS NOT NULL AND date IS NOT NULL
