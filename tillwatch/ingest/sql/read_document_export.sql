SELECT * EXCLUDE (line_id) FROM $parsed_export_lines
