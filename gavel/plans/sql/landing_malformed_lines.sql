SELECT d.file_path, d.line_no, CAST((length(regexp_replace(d.text, '(^|,)"([^"]|"")*"', '\1', 'g')) - length(replace(regexp_replace(d.text, '(^|,)"([^"]|"")*"', '\1', 'g'), ',', '')) + 1) AS INTEGER) AS fields, CAST((length(regexp_replace(h.text, '(^|,)"([^"]|"")*"', '\1', 'g')) - length(replace(regexp_replace(h.text, '(^|,)"([^"]|"")*"', '\1', 'g'), ',', '')) + 1) AS INTEGER) AS expected, d.line
FROM (SELECT file_path, line_no, line, regexp_replace(line, '\r$', '') AS text FROM landing_lines) d
JOIN (SELECT file_path, regexp_replace(line, '\r$', '') AS text FROM landing_lines WHERE line_no = 1) h ON h.file_path = d.file_path
WHERE d.line_no > 1 AND d.text <> '' AND (length(regexp_replace(d.text, '(^|,)"([^"]|"")*"', '\1', 'g')) - length(replace(regexp_replace(d.text, '(^|,)"([^"]|"")*"', '\1', 'g'), ',', '')) + 1) <> (length(regexp_replace(h.text, '(^|,)"([^"]|"")*"', '\1', 'g')) - length(replace(regexp_replace(h.text, '(^|,)"([^"]|"")*"', '\1', 'g'), ',', '')) + 1)
