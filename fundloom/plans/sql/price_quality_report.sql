-- uses: clean_feed
WITH bars AS (
    SELECT *, close AS adj_close, row_number() OVER (ORDER BY date, fetched_at, bar_id) AS step
    FROM clean_feed
), missing AS (
    SELECT count(*) - count(COLUMNS(* EXCLUDE (date, ticker))) FROM ($returns_of_bars)
), gaps AS (
    SELECT ticker, date - lag(date) OVER (PARTITION BY ticker ORDER BY step) AS gap FROM bars
), findings (check_name, subject, amount, severity) AS (
    SELECT 'duplicate_keys', 'all', count(*) - count(DISTINCT (ticker, date)), 'error' FROM bars
    UNION ALL
    SELECT 'null_count', name, value, 'warning' FROM (UNPIVOT missing ON COLUMNS(*))
    UNION ALL
    SELECT 'calendar_gap', ticker, max(gap), 'warning' FROM gaps WHERE gap > 5 GROUP BY ticker
)
SELECT * FROM findings WHERE amount > 0
