-- Two-word phrases of the socket feed and their lift over chance.
WITH l AS (SELECT string_split(rtrim(line, ' '), ' ') AS t FROM line_feed WHERE rtrim(line, ' ') <> ''),
p AS (SELECT t[i] AS first_word, t[i + 1] AS second_word FROM (SELECT t, unnest(range(1, len(t))) AS i FROM l)),
c AS (SELECT first_word, second_word, count(*) AS total FROM p GROUP BY ALL)
SELECT *, total::DOUBLE * sum(total) OVER () / (sum(total) OVER (PARTITION BY first_word)
                                                * sum(total) OVER (PARTITION BY second_word)) AS lift
FROM c
