-- The seasonal rates under each listed spelling.
-- uses: rate_by_season_state_demographics
SELECT labels.season, rates.* EXCLUDE (season)
FROM rate_by_season_state_demographics AS rates
JOIN (SELECT DISTINCT season FROM season_labels) AS labels
    ON lower(labels.season) = lower(rates.season)
ORDER BY fatality_rate_per_100 DESC, labels.season, state, age_group, gender
