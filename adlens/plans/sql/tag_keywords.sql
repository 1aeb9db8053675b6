-- Keyword tags of 3 to 8 code points, stop words removed.
SELECT sessionid, 'K' || token AS tag, 1 AS weight FROM (
  SELECT sessionid, unnest(string_split(keywords, '|')) AS token FROM adlog WHERE keywords IS NOT NULL
) WHERE length(token) BETWEEN 3 AND 8 AND token NOT IN (SELECT value FROM stopword_lines)
