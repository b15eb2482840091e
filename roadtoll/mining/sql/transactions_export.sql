-- The features of each victim as a basket of four items.
-- uses: mining_features
SELECT crash_id,
    [
        'vehicle=' || vehicle_type,
        'driver_age=' || coalesce(age_group, 'nan'),
        'gender=' || coalesce(gender, 'nan'),
        'state=' || coalesce(state, 'nan')
    ] AS "transaction"
FROM mining_features
