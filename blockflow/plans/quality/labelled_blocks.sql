-- Every stored block with the label that the bands of its year give its average.
SELECT *, (
    SELECT arg_max(label, lo) FROM band_limits
    WHERE yr = year(from_date) AND lo <= intensity_average AND intensity_average < hi
) AS band_label
FROM stored_blocks
