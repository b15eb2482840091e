-- The first five people without an age.
-- uses: unfilled_people
SELECT * FROM unfilled_people
WHERE age IS NULL
ORDER BY ALL LIMIT 5
