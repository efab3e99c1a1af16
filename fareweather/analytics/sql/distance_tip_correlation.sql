WITH fits AS (
    SELECT
        trip_set,
        count(tip_percentage) AS num_trips,
        min(distance_km) < max(distance_km) AS km_varies,
        min(tip_percentage) < max(tip_percentage) AS tip_varies,
        corr(tip_percentage, distance_km) AS correlation,
        regr_slope(tip_percentage, distance_km) AS slope,
        regr_intercept(tip_percentage, distance_km) AS intercept
    FROM (VALUES ('all'), ('card')) trip_sets (trip_set)
    LEFT JOIN valid_trips
        ON tip_percentage IS NOT NULL AND (trip_set = 'all' OR payment_type = 'Credit card')
    GROUP BY trip_set
)
SELECT
    trip_set, num_trips,
    if(km_varies AND tip_varies, correlation, NULL) AS correlation,
    if(km_varies, slope, NULL) AS slope,
    if(km_varies, intercept, NULL) AS intercept
FROM fits
