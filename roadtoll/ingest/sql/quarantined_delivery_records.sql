-- The records of accepted files that are wider than their header.
-- uses: delivery_fields delivery_headers rejected_delivery_files
SELECT table_name, file_name, record, (width - header_width)::INTEGER AS extra_fields
FROM delivery_fields
JOIN delivery_headers USING (table_name, file_name, field_no)
ANTI JOIN rejected_delivery_files USING (table_name, file_name)
WHERE field_no = 1 AND width > header_width AND table_name <> 'count_file_lines'
