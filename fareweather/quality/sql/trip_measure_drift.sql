WITH measured AS (
    SELECT
        file_month,
        unnest(['fare_amount', 'distance_km', 'trip_duration_minutes', 'tip_percentage'])
            AS measure,
        unnest([fare_amount, distance_km, trip_duration_minutes, tip_percentage]) AS amount
    FROM valid_trips
    WHERE file_month IS NOT NULL
),
counted AS (
    SELECT
        file_month, measure,
        if(amount IS NULL, -1, floor(3 * ln(1 + least(greatest(amount, 0), 1000)))) AS bin,
        count(*) AS trips
    FROM measured
    GROUP BY ALL
),
earlier AS (
    SELECT (file_month + INTERVAL 1 MONTH)::DATE AS file_month, measure, bin, trips AS before
    FROM counted
),
shares AS (
    SELECT
        *,
        (coalesce(trips, 0) + 0.5) / sum(coalesce(trips, 0) + 0.5) OVER histogram AS share,
        (coalesce(before, 0) + 0.5) / sum(coalesce(before, 0) + 0.5) OVER histogram AS share_before
    FROM counted FULL JOIN earlier USING (file_month, measure, bin)
    WINDOW histogram AS (PARTITION BY file_month, measure)
)
SELECT
    file_month, measure, sum(trips)::BIGINT AS num_trips, sum(before)::BIGINT AS previous_trips,
    sum((share - share_before) * ln(share / share_before)) AS stability_index,
    (count(*) - 1 + 3 * sqrt(2 * (count(*) - 1))) * (1 / num_trips + 1 / previous_trips)
        AS noise_limit,
    stability_index >= 0.1 AND stability_index > noise_limit AS drifted
FROM shares
GROUP BY file_month, measure
HAVING num_trips > 0 AND previous_trips > 0
