-- Crash rows of the reporting period, repeats included.
-- uses: decoded_crashes
SELECT * EXCLUDE (whole_year) FROM decoded_crashes WHERE year BETWEEN 2001 AND 2023
