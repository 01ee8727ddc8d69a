"""Look up index levels from each year's labelled bands of average intensity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, get, sort_array, struct, year

from blockflow.functions.times import to_utc_date
from blockflow.operators.joins import enable_skew_join


def with_band_label(
    blocks: DataFrame, bands: DataFrame, time_col: str, output_col: str
) -> DataFrame:
    """Add the label of the band containing `intensity_average` for the year of `time_col`, or null.

    If bands overlap, the one with the highest `lo` applies. Each year's few bands are collected
    into one row to avoid join fan-out, and Spark broadcasts them once their runtime size is known.
    """
    bands_desc = sort_array(collect_set(struct("lo", "hi", "label")), asc=False)
    bands_by_year = bands.groupBy(col("yr").alias("band_year")).agg(
        bands_desc.alias("bands")
    )
    average = col("intensity_average")
    matches = F.filter(
        "bands", lambda band: (band["lo"] <= average) & (average < band["hi"])
    )
    return blocks.join(
        enable_skew_join(bands_by_year),
        year(to_utc_date(time_col)) == col("band_year"),
        "left",
    ).select(*blocks.columns, get(matches, 0)["label"].alias(output_col))
