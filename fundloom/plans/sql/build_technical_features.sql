-- uses: return_features
WITH prices AS (SELECT * FROM return_features)
SELECT * FROM ($features_of_prices)
