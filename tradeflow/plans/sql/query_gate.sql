-- Whether each distinct extracted SQL text is exactly one read-only query.
WITH texts AS (
  SELECT DISTINCT CASE WHEN regexp_matches(content, '(?s)```sql\n(.*)\n```')
            THEN regexp_extract(content, '(?s)```sql\n(.*)\n```', 1) END AS sql_text
  FROM messages
),
bodies AS (
  SELECT sql_text, regexp_replace(trim(sql_text), '[\s;]+$', '') AS body
  FROM texts WHERE sql_text IS NOT NULL
)
SELECT sql_text,
       (regexp_matches(
          regexp_replace(body, '^(\s+|--[^\n]*(\n|$)|/\*(?s:.*?)\*/|\()*', ''),
          '^(?i:select|with|from|values|table)([^A-Za-z]|$)')
        AND NOT coalesce((json_serialize_sql(body)::JSON->>'error')::BOOLEAN, true)
        AND json_array_length(json_serialize_sql(body)::JSON->'statements') = 1) AS accepted
FROM bodies
