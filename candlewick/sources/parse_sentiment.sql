-- One mood-index value per UTC date: the newest response, then the first entry in it.
WITH mood AS (
    SELECT response_id, fetched_at, pos,
           TRY_CAST(trim(entry.timestamp) AS BIGINT) AS epoch_s,
           TRY_CAST(trim(entry.value) AS DOUBLE) AS value
    FROM (SELECT response_id, fetched_at, unnest(d) AS entry, generate_subscripts(d, 1) AS pos
          FROM (SELECT response_id, fetched_at,
                       from_json(body, '{"data":[{"timestamp":"VARCHAR","value":"VARCHAR"}]}').data AS d
                FROM index_responses
                WHERE endpoint = 'mood_index' AND http_status = 200 AND json_valid(body)))
)
SELECT CAST(make_timestamp(epoch_s * 1000000) AS DATE) AS date, value AS fear_greed, response_id
FROM mood
WHERE epoch_s IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
QUALIFY row_number() OVER (PARTITION BY CAST(make_timestamp(epoch_s * 1000000) AS DATE)
                           ORDER BY fetched_at DESC, response_id DESC, pos ASC) = 1
