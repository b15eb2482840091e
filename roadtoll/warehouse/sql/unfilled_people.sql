-- The distinct people killed, before their ages are filled.
-- uses: victims
SELECT DISTINCT crash_id, road_user, gender, age, age_group FROM victims
