SELECT line_id, update_id, line_text FROM merged_lines
