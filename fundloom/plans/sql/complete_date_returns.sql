-- uses: wide_prices_to_long
WITH traded AS (
    SELECT * FROM wide_prices_to_long
    WHERE file_id NOT IN (
        SELECT file_id FROM wide_prices_to_long GROUP BY file_id, ticker, date HAVING count(*) > 1
    )
    QUALIFY count(coalesce(open, high, low, close, adj_close, volume))
        OVER (PARTITION BY file_id, date) > 0
), filled AS (
    SELECT file_id, ticker, date,
           last_value(COLUMNS(* EXCLUDE (file_id, ticker, date)) IGNORE NULLS) OVER series
    FROM traded
    WINDOW series AS (PARTITION BY file_id, ticker ORDER BY date)
), changes AS (
    SELECT file_id, ticker, date,
           COLUMNS(* EXCLUDE (file_id, ticker, date))
               / nullif(lag(COLUMNS(* EXCLUDE (file_id, ticker, date))) OVER series, 0) - 1
    FROM filled
    WINDOW series AS (PARTITION BY file_id, ticker ORDER BY date)
)
SELECT * FROM changes
QUALIFY bool_and(open + high + low + close + adj_close + volume IS NOT NULL)
    OVER (PARTITION BY file_id, date)
