-- The size of each table of the star, with the ingested deliveries in place of the raw tables.
-- uses: crashes=crash_files_ingest fatalities=fatality_files_ingest warehouse_load
SELECT * FROM warehouse_load
