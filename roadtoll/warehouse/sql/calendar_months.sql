-- What each month of the year belongs to.
SELECT *
FROM (VALUES
    (1, 'Summer', 1, 1, 1, 'Peak'),
    (2, 'Summer', 1, 0, 0, 'Peak'),
    (3, 'Autumn', 1, 0, 0, 'Off Peak'),
    (4, 'Autumn', 2, 0, 1, 'Off Peak'),
    (5, 'Autumn', 2, 0, 0, 'Off Peak'),
    (6, 'Winter', 2, 0, 0, 'Secondary Peak'),
    (7, 'Winter', 3, 0, 1, 'Secondary Peak'),
    (8, 'Winter', 3, 0, 0, 'Off Peak'),
    (9, 'Spring', 3, 0, 1, 'Off Peak'),
    (10, 'Spring', 4, 0, 1, 'Off Peak'),
    (11, 'Spring', 4, 1, 0, 'Off Peak'),
    (12, 'Summer', 4, 1, 0, 'Peak')
) AS months(month, season, quarter, is_holiday_season, is_school_holiday, tourism_season)
