-- One row per token of every socket-feed line, with its 0-based position.
SELECT line_id, ts::TIMESTAMP AS ts, (generate_subscripts(toks, 1) - 1)::INT AS pos, unnest(toks) AS word
FROM (SELECT line_id, ts, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS toks FROM line_feed) t
