-- Lines of the static files, split at LF, CRLF and lone CR, numbered from 1.
WITH f AS (SELECT path, CASE WHEN starts_with(content, chr(65279)) THEN content[2:] ELSE content END AS body FROM static_files),
p AS (SELECT path, string_split_regex(body, '\r\n|\r|\n') AS parts FROM f),
q AS (SELECT path, CASE WHEN parts[-1] = '' THEN parts[1:len(parts) - 1] ELSE parts END AS ls FROM p)
SELECT path, (generate_subscripts(ls, 1))::BIGINT AS line_no, unnest(ls) AS line FROM q
