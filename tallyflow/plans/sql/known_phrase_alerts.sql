WITH s AS (
  SELECT unnest(string_split(replace(replace(CASE WHEN content[1] = chr(65279) THEN content[2:] ELSE content END,
    chr(13) || chr(10), chr(10)), chr(13), chr(10)), chr(10))) AS line FROM static_files),
p AS (SELECT DISTINCT list_filter(string_split(line, ' '), lambda x: x <> '') AS p FROM s),
l AS (SELECT DISTINCT ON (line_id) line_id, ts, sender, list_filter(string_split(line, ' '), lambda x: x <> '') AS w
      FROM line_feed WHERE line IS NOT NULL),
f AS (SELECT line_id, ts, sender, array_to_string(p, ' ') AS phrase, w, p FROM l JOIN p ON len(p) > 0
      AND contains(' ' || array_to_string(w, ' ') || ' ', ' ' || array_to_string(p, ' ') || ' '))
SELECT line_id, ts, sender, phrase,
       len(list_filter(range(1, len(w) - len(p) + 2), lambda i: w[i:i + len(p) - 1] = p)) AS occurrences FROM f
