-- The columns of the victims that the warehouse uses.
-- uses: victims
SELECT crash_id, year, road_user, gender, age, age_group FROM victims
