WITH {{decoded_messages}},
judged AS (
    SELECT *,
           CASE WHEN payload IS NULL OR regexp_full_match(payload, '\s*(null|\{\s*\})?\s*') THEN 'empty'
                WHEN body IS NULL THEN 'bad_json'
                WHEN ts IS NULL THEN 'bad_timestamp'
                WHEN "close" IS NULL THEN 'bad_close' END AS reject_reason
    FROM decoded_messages
)
SELECT seq, symbol, CASE WHEN reject_reason IS NULL THEN ts END AS ts,
       CASE WHEN reject_reason IS NULL THEN "close" END AS "close", reject_reason
FROM judged
