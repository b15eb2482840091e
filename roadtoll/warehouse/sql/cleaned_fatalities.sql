-- Victim rows of the reporting period, repeats included.
-- uses: decoded_fatalities
SELECT * EXCLUDE (whole_year) FROM decoded_fatalities WHERE year BETWEEN 2001 AND 2023
