-- Each assistant message with the content of the previous turn.
WITH turns AS (
  SELECT DISTINCT ON (conv_id, turn) conv_id, turn, content FROM messages
),
prev AS (
  SELECT conv_id, turn, lag(content) OVER (PARTITION BY conv_id ORDER BY turn) AS prompt
  FROM turns
)
SELECT m.conv_id, m.turn, p.prompt, m.content AS answer
FROM messages m JOIN prev p ON m.conv_id = p.conv_id AND m.turn = p.turn
WHERE m.role = 'assistant'
