"""DataFrame transformations shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    forall,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from blockflow.runtime import checkpoint_to_shared_dir

ROWS_PER_SALT = 100_000
MAX_SALTED_KEYS = 50_000
MAX_BROADCAST_VALUES = 1_000_000


def unique_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    return "_" * (1 + max(map(len, df.columns)))


def expand_struct(df: DataFrame, value: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing columns of the same name."""
    temp_col = unique_column_name(df)
    struct_df = df.withColumn(temp_col, value)
    names = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns({name: col(temp_col)[name] for name in names}).drop(
        temp_col
    )


def deduplicate_by_id(df: DataFrame, id_col: str, *content_cols: str) -> DataFrame:
    """Drop null ids and keep the row with the greatest `content_cols` values for each id.

    The duplicate check reads only the id column. If ids are unique, full rows are not shuffled.
    """
    df = df.filter(col(id_col).isNotNull())
    if df.select(count(id_col) == count_distinct(id_col)).first()[0]:
        return df
    max_row = max_by(struct("*"), struct(*content_cols)).alias("row")
    return df.groupBy(col(id_col).alias("id")).agg(max_row).select("row.*")


def is_finite_vector(vector: Column) -> Column:
    """Check that a vector is non-null and has no null, NaN or infinite elements."""
    all_finite = forall(
        vector, lambda value: F.abs(value.cast("double")) < float("inf")
    )
    return coalesce(all_finite, lit(False))


def salt_skewed_keys(
    df: DataFrame, groups: DataFrame, key: str, spread_by: str, rows_per_salt: int
) -> tuple[DataFrame, DataFrame]:
    """Add a `salt` to spread skewed keys across tasks, and replicate their group rows per salt.

    `groups` is a materialized table with one row per key and that key's row count in `n_rows`.
    The list of skewed keys is broadcast, so it is limited to the most frequent. Keys beyond that
    limit stay unsalted, and each accounts for less than `1 / MAX_SALTED_KEYS` of the rows.
    """
    skewed_keys = (
        groups.filter(col("n_rows") > rows_per_salt)
        .orderBy(desc("n_rows"), key)
        .limit(MAX_SALTED_KEYS)
        .select(key, ceil(col("n_rows") / rows_per_salt).alias("salt"))
    )
    n_salts = coalesce("salt", lit(1))
    joined_df = df.join(broadcast(skewed_keys), key, "left")
    joined_groups = groups.join(broadcast(skewed_keys), key, "left")
    return (
        joined_df.withColumn("salt", pmod(xxhash64(spread_by), n_salts)),
        joined_groups.withColumn("salt", explode(sequence(lit(0), n_salts - 1))),
    )


def join_salted(
    df: DataFrame, groups: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Join each row to its group, salting skewed join keys to spread them across tasks."""
    salted_df, salted_groups = salt_skewed_keys(
        df, groups, key, spread_by, ROWS_PER_SALT
    )
    return salted_df.join(salted_groups, [key, "salt"]).drop("salt")


def broadcast_if_small(df: DataFrame, n_values: int) -> DataFrame:
    """Add a broadcast hint if `n_values`, the number of integers in `df`, is within the limit."""
    return broadcast(df) if n_values <= MAX_BROADCAST_VALUES else df


def filter_by_ids(df: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join against `ids`, broadcasting small id sets to avoid shuffling `df`."""
    ids = checkpoint_to_shared_dir(ids)
    return df.join(broadcast_if_small(ids, ids.count()), ids.columns, how)


def sample_training_labels(labels: DataFrame, size: int, balanced: bool) -> DataFrame:
    """Sample up to `size` of the `id, label` rows by id hash and add a broadcast hint.

    The `draw` column gives the sampling order. If `balanced`, classes are sampled evenly until
    each is exhausted. Null ids, null labels and ids with conflicting labels are excluded.
    """
    consistent_df = (
        labels.dropna()
        .groupBy("id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter(col("label") == col("highest"))
    )
    sort_key = xxhash64("id") / 2.0**64 + 0.5
    if balanced:
        consistent_df = consistent_df.join(
            consistent_df.groupBy("label").count(), "label"
        )
        sort_key *= col("count")
    sample = (
        consistent_df.select("id", "label", sort_key.alias("draw"))
        .orderBy("draw", "id")
        .limit(size)
    )
    return broadcast(sample)
