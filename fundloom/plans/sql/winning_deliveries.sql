-- uses: clean_feed
SELECT date, ticker, open, high, low, close, close AS adj_close, volume, bar_id
FROM clean_feed
WHERE close IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC, bar_id DESC) = 1
