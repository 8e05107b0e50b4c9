-- uses: ticker_comentions
WITH RECURSIVE edges AS (
    SELECT unnest([ticker_a, ticker_b]) AS one, unnest([ticker_b, ticker_a]) AS other
    FROM ticker_comentions WHERE 20 * n_shared >= n_a + n_b - n_shared
), reachable (ticker, member) AS (
    SELECT DISTINCT ticker, ticker FROM news_hits
    UNION
    SELECT ticker, other FROM reachable JOIN edges ON one = member
)
SELECT ticker, min(member) AS group_ticker, count(*) AS group_size FROM reachable GROUP BY ticker
