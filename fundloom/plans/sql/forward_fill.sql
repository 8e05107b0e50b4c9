-- uses: clean_bars
WITH bars AS (
         SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date) AS place FROM clean_bars
     ),
     priced AS (SELECT * FROM bars WHERE adj_close IS NOT NULL)
SELECT bars.ticker, bars.date, priced.adj_close AS filled_close, priced.date AS price_date,
       bars.place - priced.place AS stale_rows
FROM bars ASOF LEFT JOIN priced ON bars.ticker = priced.ticker AND bars.date >= priced.date
