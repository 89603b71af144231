-- The last value of each top-level key of each object, read as every type that it can have.
SELECT
    text,
    key,
    CASE
        WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN type = 'VARCHAR' THEN 'string'
        ELSE lower(type)
    END AS json_type,
    if(json_type = 'string', value ->> '$', NULL) AS as_text,
    if(type LIKE '%BIGINT', try_cast(value AS BIGINT), NULL) AS as_integer,
    if(json_type = 'number', try_cast(value AS DOUBLE), NULL) AS as_number,
    if(
        regexp_full_match(upper(as_text), '\d{4}(-\d\d){2}T\d\d(:\d\d){2}(\.\d+)?(Z|[+-]\d\d:\d\d)'),
        try_cast(upper(as_text) AS TIMESTAMPTZ),
        NULL
    ) AS as_rfc3339,
    if(
        as_number >= -62135596800 AND as_number < 253402300800,
        make_timestamptz(floor(value::VARCHAR::DECIMAL(30, 15) * 1000000)::BIGINT),
        as_rfc3339
    ) AS as_instant
FROM json_objects, json_each(try_cast(text AS JSON))
QUALIFY id = max(id) OVER (PARTITION BY text, key)
