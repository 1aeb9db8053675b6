-- Non-empty keyword tokens that are not stop words.
SELECT sessionid, token FROM (
  SELECT sessionid, unnest(string_split(keywords, '|')) AS token FROM adlog WHERE keywords IS NOT NULL
) WHERE token <> '' AND token NOT IN (SELECT value FROM stopword_lines)
