-- SQL between the first sql fence and the last closing fence of each message.
SELECT conv_id, turn, role,
       CASE WHEN regexp_matches(content, '(?s)```sql\n(.*)\n```')
            THEN regexp_extract(content, '(?s)```sql\n(.*)\n```', 1) END AS sql_text
FROM messages
