SELECT conv_id, n_turns, sha256(turns) AS turns_sha256, length(loss) AS loss_chars,
       sha256(loss) AS loss_sha256
FROM (
    SELECT conv_id, count(*) AS n_turns,
           string_agg(concat(role, chr(10), text, chr(10)), '' ORDER BY turn, role, text) AS turns,
           string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn, role, text) AS loss
    FROM (
        SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text
        FROM conversations
    )
    GROUP BY conv_id
)
