WITH answered AS (
    SELECT url, request_id, outcome
    FROM ${recorded_answers} answers JOIN ${classified_responses} responses USING (url, request_id)
)
SELECT plan.series_id, first_day, last_day, missing_days,
    coalesce(answered.outcome, 'request_error') AS outcome,
    count(DISTINCT from_date) AS recovered_days
FROM ${gap_refetch_plan} plan
LEFT JOIN answered USING (url)
LEFT JOIN ${typed_records} records
    ON records.request_id = answered.request_id AND fault IS NULL AND intensity_average IS NOT NULL
        AND from_date = from_date::DATE AND to_date = from_date + INTERVAL 1 DAY
        AND from_date BETWEEN first_day AND last_day
GROUP BY ALL
