-- uses: response_objects
SELECT response_id, query,
       CASE WHEN body IS NULL THEN 'failed'
            WHEN object IS NULL THEN 'unreadable'
            WHEN (object ->> 'status') IS DISTINCT FROM 'ok' THEN 'error'
            WHEN json_array_length(object -> 'articles') > 0 THEN 'ok'
            ELSE 'empty' END AS outcome,
       object ->> 'message' AS message,
       if(outcome = 'ok', json_array_length(object -> 'articles'), 0)::BIGINT AS n_articles
FROM response_objects
