-- The lines that are records, with their fields.
SELECT * FROM log_lines JOIN json_records ON text = raw_line
