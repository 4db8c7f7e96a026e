-- First arrival of every socket-feed word and the end of the minute holding it.
SELECT word, first_ts::TIMESTAMP AS first_ts,
       make_timestamp((epoch_us(first_ts) // 60000000 + 1) * 60000000) AS batch_end
FROM (SELECT word, min(ts) AS first_ts
      FROM (SELECT ts, unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END) AS word FROM line_feed) t GROUP BY 1) f
