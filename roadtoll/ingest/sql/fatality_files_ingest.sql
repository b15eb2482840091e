-- The typed rows of the victim deliveries.
-- uses: accepted_records
SELECT file_name,
    wholes['crash_id'] AS crash_id,
    texts['year'] AS year,
    texts['road_user'] AS road_user,
    texts['gender'] AS gender,
    numbers['age'] AS age,
    texts['age_group'] AS age_group
FROM accepted_records
WHERE table_name = 'fatality_file_lines'
