-- uses: return_features
SELECT *, 'csv' AS served_from FROM return_features
