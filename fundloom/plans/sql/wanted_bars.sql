-- uses: clean_feed, accepted_funds
SELECT date, ticker, open, high, low, close, volume
FROM clean_feed JOIN accepted_funds USING (ticker)
WHERE date >= first_day AND (last_day IS NULL OR date < last_day)
  AND year(date) <= 9999 AND NOT regexp_matches(ticker, '[,\r\n]')
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC, bar_id DESC) = 1
