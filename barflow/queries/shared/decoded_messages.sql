message_fields AS (
    SELECT seq, coalesce(symbol, 'UNKEYED') AS symbol, arrived_at, payload,
           CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS body,
           json_extract_string(body, '$.timestamp') AS time_text,
           json_extract_string(body, '$.close') AS close_text
    FROM tick_messages
),
decoded_messages AS (
    SELECT seq, symbol, arrived_at, payload, body,
           CASE WHEN strftime(try_cast(time_text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = time_text AND length(time_text) = 19
                THEN time_text::TIMESTAMP END AS ts,
           CASE WHEN regexp_full_match(close_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(try_cast(close_text AS DOUBLE)) THEN close_text::DOUBLE END AS "close"
    FROM message_fields
)
