-- Word counts over all lines of all static files.
WITH f AS (SELECT path, CASE WHEN starts_with(content, chr(65279)) THEN content[2:] ELSE content END AS body FROM static_files),
p AS (SELECT path, string_split_regex(body, '\r\n|\r|\n') AS parts FROM f),
q AS (SELECT path, unnest(CASE WHEN parts[-1] = '' THEN parts[1:len(parts) - 1] ELSE parts END) AS line FROM p)
SELECT word, count(*)::BIGINT AS total FROM (SELECT unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END) AS word FROM q) t GROUP BY 1
