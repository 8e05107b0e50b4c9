-- uses: wanted_bars, land_raw_prices
WITH tickers AS (SELECT DISTINCT ticker FROM wanted_bars SEMI JOIN land_raw_prices USING (date)),
     grid AS (
         SELECT ticker, unnest((SELECT list(DISTINCT date) FROM land_raw_prices)) AS date
         FROM tickers
     ),
     bars AS (
         SELECT *, close AS adj_close, date AS step
         FROM grid LEFT JOIN wanted_bars USING (ticker, date)
     ),
     prices AS ($returns_of_bars)
SELECT * FROM ($features_of_prices)
