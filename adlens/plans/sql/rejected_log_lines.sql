-- Raw lines with fewer than 85 fields.
SELECT value, CAST(len(string_split(value, ',')) AS INTEGER) AS n_fields
FROM adlog_lines WHERE len(string_split(value, ',')) < 85
