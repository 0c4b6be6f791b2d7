-- The top-level elements of the archived JSON files. A file that is no JSON has one row.
WITH documents AS (
    SELECT file_path, landed_at, split_part(file_path, '/', 1) AS source, json_valid(body) AS is_json,
           CASE WHEN NOT is_json THEN '[null]' WHEN json_type(body) = 'ARRAY' THEN body
               ELSE '[' || body || ']' END AS listed
    FROM bronze_files
    WHERE ends_with(file_path, '.json')
)
SELECT file_path, landed_at, source, is_json, unnest(range(json_array_length(listed)::bigint))::int AS pos,
       unnest(json_extract(listed, '$[*]')) AS element
FROM documents
