-- The header fields of the deliveries and their cleaned names.
-- uses: delivery_fields
SELECT table_name, file_name, field_no, width AS header_width, text AS raw_name,
    regexp_replace(trimmed, '\r\n|\r|\n', ' ', 'g') AS clean_name,
    regexp_replace(lower(clean_name), '[[:space:]]+', '_', 'g') AS column_name
FROM delivery_fields
WHERE record_no = 1
