-- Distinct stop words, whole lines as written.
SELECT DISTINCT value AS word FROM stopword_lines
