-- Lines, tokens and distinct words per ten-second interval of the socket feed.
WITH l AS (SELECT make_timestamp((epoch_us(ts) // 10000000 + 1) * 10000000) AS batch_end, count(*)::BIGINT AS lines FROM line_feed GROUP BY 1),
t AS (SELECT batch_end, count(*)::BIGINT AS tokens, count(DISTINCT word)::BIGINT AS distinct_words
      FROM (SELECT make_timestamp((epoch_us(ts) // 10000000 + 1) * 10000000) AS batch_end, unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END) AS word FROM line_feed) x GROUP BY 1)
SELECT l.batch_end, l.lines, coalesce(t.tokens, 0)::BIGINT AS tokens,
       coalesce(t.distinct_words, 0)::BIGINT AS distinct_words
FROM l LEFT JOIN t USING (batch_end)
