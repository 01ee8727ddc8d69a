"""A sharded index of the distinct lines in a corpus, using about five bytes per line.

Each shard is a minimal perfect hash over its line hashes. The slots index an array of 16-bit
fingerprints and an array of document counts, so the hashes themselves are not stored.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit, pmod

from blockflow.llm.frames import salt_skewed_keys
from blockflow.llm.perfect_hash import PerfectHash
from blockflow.runtime import checkpoint_to_shared_dir, get_shuffle_partitions

_SHARD_SCHEMA = (
    "shard long, n_rows long, level_sizes array<long>, bits binary, "
    "fingerprints binary, count_type string, counts binary, keepers binary"
)


@dataclass(frozen=True)
class LineIndex:
    """A line index stored as one row per shard and never collected to the driver."""

    shards: DataFrame
    n_shards: int
    probes_per_task: int

    @classmethod
    def build(cls, lines: DataFrame, lines_per_task: int) -> "LineIndex":
        """Build the index from rows with a document `id`, a `high, low` hash and `is_first`.

        `is_first` flags the first occurrence of a hash within its document.
        """
        line_stats = checkpoint_to_shared_dir(
            lines.groupBy("high", "low").agg(
                count_if("is_first").alias("n_documents"),
                count("*").alias("n_rows"),
                F.max("id").alias("keeper"),
            )
        )
        n_distinct, n_lines = line_stats.select(count("*"), F.sum("n_rows")).first()
        n_shards = max(
            get_shuffle_partitions(lines.sparkSession), n_distinct // lines_per_task + 1
        )
        by_shard = line_stats.withColumn("shard", pmod("high", lit(n_shards))).groupBy(
            "shard"
        )
        shards = checkpoint_to_shared_dir(
            by_shard.applyInArrow(_build_shard, _SHARD_SCHEMA)
        )
        return cls(
            shards, n_shards, 2 * min((n_lines or 0) // n_shards + 1, lines_per_task)
        )

    def probe(self, lines: DataFrame, min_documents: int) -> DataFrame:
        """Return `id, line_no, keeper` for lines found in at least `min_documents` documents.

        `keeper` is the largest id among the documents containing the line. Shards skewed by very
        frequent lines are replicated across tasks. For unindexed lines, the fingerprint check has
        a false positive rate of 1 in 65,536.
        """

        def probe_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
            hits = np.zeros(len(probes), bool)
            canonical_ids = np.empty(0, np.int64)
            for row in shard.to_pylist():
                hits, canonical_ids = _probe_shard(
                    row, _extract_keys(probes), max(min_documents, 2)
                )
            matches = probes.select(["id", "line_no"]).filter(pa.array(hits))
            return matches.append_column("keeper", pa.array(canonical_ids))

        sharded_df = lines.withColumn("shard", pmod("high", lit(self.n_shards)))
        salted_df, replicas = salt_skewed_keys(
            sharded_df, self.shards, "shard", "id", self.probes_per_task
        )
        cogrouped = salted_df.groupBy("shard", "salt").cogroup(
            replicas.groupBy("shard", "salt")
        )
        return cogrouped.applyInArrow(probe_shard, "id long, line_no int, keeper long")


def _build_shard(lines: pa.Table) -> pa.Table:
    """Build a shard, using the smallest count dtype and storing `keeper` only for shared lines."""
    keys = _extract_keys(lines)
    perfect_hash = PerfectHash.build(keys)
    slot_order = np.argsort(perfect_hash.slots(keys))
    counts = lines["n_documents"].to_numpy()[slot_order]
    count_type = np.min_scalar_type(counts.max())
    row = {
        "shard": lines["shard"][0].as_py(),
        "n_rows": int(lines["n_rows"].to_numpy().sum()),
        "level_sizes": perfect_hash.level_sizes,
        "bits": perfect_hash.bits,
        "fingerprints": _fingerprints(keys)[slot_order].tobytes(),
        "count_type": count_type.str,
        "counts": counts.astype(count_type).tobytes(),
        "keepers": lines["keeper"]
        .to_numpy()[slot_order][counts > 1]
        .astype("<i8")
        .tobytes(),
    }
    return pa.Table.from_pylist([row])


def _probe_shard(
    shard: dict, keys: np.ndarray, min_count: int
) -> tuple[np.ndarray, np.ndarray]:
    counts = np.frombuffer(shard["counts"], shard["count_type"])
    slots = PerfectHash(shard["bits"], shard["level_sizes"]).slots(keys)
    matches = np.frombuffer(shard["fingerprints"], "<u2")[slots] == _fingerprints(keys)
    hits = (slots >= 0) & matches & (counts[slots] >= min_count)
    shared_slots = np.flatnonzero(counts > 1)
    return (
        hits,
        np.frombuffer(shard["keepers"], "<i8")[
            np.searchsorted(shared_slots, slots[hits])
        ],
    )


def _extract_keys(lines: pa.Table) -> np.ndarray:
    return np.column_stack([lines["high"].to_numpy(), lines["low"].to_numpy()]).view(
        np.uint64
    )


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return keys[:, 1].astype("<u2")
