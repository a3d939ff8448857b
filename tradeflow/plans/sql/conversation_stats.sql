-- Per conversation: messages by role, answers carrying SQL and flagged answers.
SELECT conv_id, count(*) AS message_count,
       count(*) FILTER (WHERE role = 'user') AS user_turns,
       count(*) FILTER (WHERE role = 'assistant') AS assistant_turns,
       count(*) FILTER (WHERE role = 'data') AS data_turns,
       count(*) FILTER (WHERE role = 'assistant' AND (CASE WHEN regexp_matches(content, '(?s)```sql\n(.*)\n```')
            THEN regexp_extract(content, '(?s)```sql\n(.*)\n```', 1) END) IS NOT NULL) AS sql_answers,
       count(*) FILTER (WHERE role = 'assistant' AND regexp_matches(content, '(?i)^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*(drop|alter|truncate|delete|insert|update)[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]')) AS flagged_answers
FROM messages
GROUP BY conv_id
