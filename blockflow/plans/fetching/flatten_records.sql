SELECT request_id, pos, from_date AS "from", to_date AS "to", intensity_max AS "intensity.max",
    intensity_average AS "intensity.average", intensity_min AS "intensity.min",
    intensity_index AS "intensity.index", other_fields
FROM ${rename_columns}
