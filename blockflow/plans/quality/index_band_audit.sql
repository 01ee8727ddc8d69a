SELECT year(from_date)::INT AS yr, intensity_index, band_label, count(*) AS blocks,
    min(intensity_average) AS least_average, max(intensity_average) AS greatest_average,
    coalesce(intensity_index = band_label, false) AS agrees
FROM ${labelled_blocks}
GROUP BY ALL
