-- Non-assistant rows, and one copy of each assistant row whose text did not
-- appear at an earlier turn of its conversation.
WITH firsts AS (
  SELECT conv_id, content, min(turn) AS first_turn
  FROM messages WHERE content IS NOT NULL
  GROUP BY conv_id, content
),
answers AS (
  SELECT DISTINCT ON (conv_id, turn) * FROM messages WHERE role = 'assistant'
)
SELECT conv_id, turn, role, content FROM messages WHERE role <> 'assistant'
UNION ALL
SELECT a.conv_id, a.turn, a.role, a.content
FROM answers a LEFT JOIN firsts f ON a.conv_id = f.conv_id AND a.content = f.content
WHERE a.content IS NULL OR a.turn <= f.first_turn
