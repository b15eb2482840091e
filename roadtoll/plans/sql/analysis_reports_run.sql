-- An overview of the eight standard reports.
-- uses: rate_by_vehicle_type rate_by_demographics rate_by_state rate_by_time_of_day yearly_trend
-- uses: rate_by_holiday rate_by_season_state_demographics rate_by_clean_season
WITH reports(report_name, row_count, crashes, deaths, top_rate) AS (
    SELECT 'rate_by_vehicle_type',
        count(*), sum(total_crashes), sum(total_fatalities), max(fatality_rate_per_100)
    FROM rate_by_vehicle_type
    UNION ALL
    SELECT 'rate_by_demographics',
        count(*), sum(total_crashes), sum(total_fatalities), max(fatality_rate_per_100)
    FROM rate_by_demographics
    UNION ALL
    SELECT 'rate_by_state',
        count(*), sum(total_crashes), sum(total_fatalities), max(fatality_rate_per_100)
    FROM rate_by_state
    UNION ALL
    SELECT 'rate_by_time_of_day',
        count(*), sum(total_crashes), sum(total_fatalities), max(fatality_rate_per_100)
    FROM rate_by_time_of_day
    UNION ALL
    SELECT 'yearly_trend',
        count(*), sum(total_crashes), sum(total_fatalities), NULL
    FROM yearly_trend
    UNION ALL
    SELECT 'rate_by_holiday',
        count(*), sum(total_crashes), sum(total_fatalities), max(fatality_rate_per_100)
    FROM rate_by_holiday
    UNION ALL
    SELECT 'rate_by_season_state_demographics',
        count(*), sum(total_crashes), sum(total_fatalities), max(fatality_rate_per_100)
    FROM rate_by_season_state_demographics
    UNION ALL
    SELECT 'rate_by_clean_season',
        count(*), sum(total_crashes), sum(total_fatalities), max(fatality_rate_per_100)
    FROM rate_by_clean_season
)
SELECT report_name, row_count, coalesce(crashes, 0)::BIGINT AS total_crashes,
    coalesce(deaths, 0)::BIGINT AS total_fatalities, top_rate
FROM reports
