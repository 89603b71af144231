-- The distinct lines and message values that are exactly one strict JSON object.
-- DuckDB also accepts NaN, infinities and trailing commas, which the pattern rules out.
SELECT text
FROM (SELECT raw_line AS text FROM log_lines UNION SELECT msg_value FROM topic_messages)
WHERE if(json_valid(text), json_type(text), NULL) = 'OBJECT'
    AND NOT regexp_matches(
        regexp_replace(text, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[]}]'
    )
