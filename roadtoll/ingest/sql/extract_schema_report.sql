-- The names, filled rows and type of each delivered column.
-- uses: delivery_headers delivery_fields
SELECT header.table_name, header.file_name, header.field_no::INTEGER AS field_no,
    raw_name, clean_name, column_name, count(text) AS filled_count,
    CASE
        WHEN count(text) = 0 THEN NULL
        WHEN count(whole) = count(text) THEN 'bigint'
        WHEN count(number) = count(text) THEN 'double'
        ELSE 'string'
    END AS inferred_type
FROM delivery_headers AS header
LEFT JOIN delivery_fields AS field
    ON field.table_name = header.table_name AND field.file_name = header.file_name
    AND field.field_no = header.field_no AND record_no > 1 AND width <= header_width AND text <> ''
WHERE header.table_name <> 'count_file_lines'
GROUP BY ALL
