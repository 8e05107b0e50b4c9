-- uses: clean_feed
WITH fetches AS (
    SELECT *, [open, high, low, close, volume] AS content FROM clean_feed
    QUALIFY row_number() OVER (PARTITION BY ticker, date, fetched_at ORDER BY bar_id DESC) = 1
), changes AS (
    SELECT * FROM fetches
    QUALIFY content IS DISTINCT FROM
        lag(content) OVER (PARTITION BY ticker, date ORDER BY fetched_at)
)
SELECT ticker, date, (row_number() OVER bar)::INT AS version, open, high, low, close, volume,
       fetched_at AS valid_from, lead(fetched_at) OVER bar AS valid_to
FROM changes
WINDOW bar AS (PARTITION BY ticker, date ORDER BY fetched_at)
