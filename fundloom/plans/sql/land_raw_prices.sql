-- uses: wanted_bars
SELECT * FROM wanted_bars WHERE coalesce(open, high, low, close, volume) IS NOT NULL
