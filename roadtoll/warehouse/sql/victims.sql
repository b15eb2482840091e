-- Victim rows whose crash was kept.
-- uses: cleaned_crashes cleaned_fatalities
SELECT * FROM cleaned_fatalities WHERE crash_id IN (SELECT crash_id FROM cleaned_crashes)
