WITH counted AS (SELECT *, count(*) AS occurrences FROM stored_blocks GROUP BY ALL)
SELECT * EXCLUDE (occurrences),
    (sum(occurrences) OVER same_key)::BIGINT AS copies, count(*) OVER same_key AS versions
FROM counted
WINDOW same_key AS (PARTITION BY series_id, from_date, to_date)
QUALIFY row_number() OVER (
    same_key ORDER BY occurrences DESC, intensity_max DESC, intensity_average DESC,
        intensity_min DESC, intensity_index DESC
) = 1
