SELECT series_id, from_date, to_date, intensity_average, band_label FROM ${labelled_blocks}
