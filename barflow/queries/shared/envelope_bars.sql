envelopes AS (
    SELECT seq, coalesce(symbol, 'UNKEYED') AS symbol,
           CASE WHEN json_valid(payload)
                THEN CASE WHEN json_type(payload, '$.timestamp') = 'OBJECT' THEN payload END END AS body
    FROM bar_envelopes
),
envelope_columns AS (
    SELECT seq, symbol, unnest(json_keys(body)) AS name, unnest(json_extract(body, '$.*')) AS entries FROM envelopes
),
envelope_entries AS (
    SELECT seq, symbol, name, unnest(json_keys(entries)) AS idx, unnest(json_extract(entries, '$.*')) AS entry
    FROM envelope_columns
    WHERE json_type(entries) = 'OBJECT'
),
envelope_values AS (
    SELECT *, json_extract_string(entry, '$') AS text,
           CASE WHEN strftime(try_cast(text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = text AND length(text) = 19
                THEN text::TIMESTAMP END AS time,
           CASE WHEN json_type(entry) IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND isfinite(try_cast(text AS DOUBLE))
                THEN text::DOUBLE END AS number
    FROM envelope_entries
    WHERE regexp_full_match(idx, '\d{1,18}')
),
envelope_bars AS (
    SELECT seq, idx::BIGINT AS row_idx, symbol, max(time) FILTER (name = 'timestamp') AS ts,
           max(number) FILTER (name = 'open') AS "open", max(number) FILTER (name = 'high') AS high,
           max(number) FILTER (name = 'low') AS low, max(number) FILTER (name = 'close') AS "close",
           max(number) FILTER (name = 'volume') AS volume
    FROM envelope_values
    GROUP BY seq, idx, symbol
    HAVING bool_or(name = 'timestamp')
)
