SELECT ticker,
       coalesce(try_cast(start_date AS DATE), DATE '2010-01-01') AS first_day,
       try_cast(end_date AS DATE) AS last_day
FROM fund_universe
WHERE start_date IS NOT DISTINCT FROM strftime(try_cast(start_date AS DATE), '%Y-%m-%d')
  AND end_date IS NOT DISTINCT FROM strftime(try_cast(end_date AS DATE), '%Y-%m-%d')
