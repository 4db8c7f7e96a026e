-- 30-second sliding socket-feed word counts joined to and added to the static-file counts.
WITH f AS (SELECT path, CASE WHEN starts_with(content, chr(65279)) THEN content[2:] ELSE content END AS body FROM static_files),
p AS (SELECT path, string_split_regex(body, '\r\n|\r|\n') AS parts FROM f),
q AS (SELECT path, unnest(CASE WHEN parts[-1] = '' THEN parts[1:len(parts) - 1] ELSE parts END) AS line FROM p),
s AS (SELECT word, count(*) AS total FROM (SELECT unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END) AS word FROM q) t GROUP BY 1),
c AS (SELECT make_timestamp((epoch_us(ts) // 10000000 + 1) * 10000000) AS batch_end, word, count(*) AS total
      FROM (SELECT ts, unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END) AS word FROM line_feed) t GROUP BY 1, 2),
w AS (SELECT batch_end + INTERVAL 10 SECOND * i AS window_end, word, sum(total) AS total
      FROM c, range(3) r(i) GROUP BY 1, 2)
SELECT w.window_end, w.word, w.total::BIGINT AS window_total, s.total::BIGINT AS static_total,
       (w.total + s.total)::BIGINT AS total
FROM w JOIN s USING (word)
