-- Raw lines split on every comma.
SELECT value, string_split(value, ',') AS fields, CAST(len(string_split(value, ',')) AS INTEGER) AS n_fields
FROM adlog_lines
