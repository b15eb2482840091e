-- The usable records of accepted files, as maps from column name to field.
-- uses: delivery_fields delivery_headers rejected_delivery_files
WITH first_of_name AS (
    SELECT * FROM delivery_headers
    QUALIFY field_no = min(field_no) OVER (PARTITION BY table_name, file_name, column_name)
)
SELECT table_name, file_name, record_no,
    map_from_entries(list((column_name, nullif(text, '')))) AS texts,
    map_from_entries(list((column_name, whole))) AS wholes,
    map_from_entries(list((column_name, number))) AS numbers
FROM delivery_fields
JOIN first_of_name USING (table_name, file_name, field_no)
ANTI JOIN rejected_delivery_files USING (table_name, file_name)
WHERE record_no > 1 AND width <= header_width
GROUP BY ALL
