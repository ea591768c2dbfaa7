"""Heavy-hitter detection: find frequent keys without shuffling every key.

The sketch is a concise sample (Gibbons and Matias, 1998): the sampling rate is chosen so that every heavy hitter is
sampled a few dozen times, and each task emits one count per sampled key. A fixed-size sketch would only find keys above
a fixed fraction of the table, but a few thousand rows on both sides of a join yield millions of pairs at any scale.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.keyed import union_by_name

# Expected sample count for a key at the threshold; half as many hits make a key a candidate. The false negative rate
# is one in a thousand at the threshold, and below one in a trillion for keys twice as frequent.
EXPECTED_SAMPLE_HITS = 32
# Maximum number of candidate key hashes to broadcast, at eight bytes each.
MAX_CANDIDATES = 1_000_000


def find_heavy_hitters(
    tables: Mapping[str, DataFrame],
    on: Sequence[str],
    min_count: float,
    most_suspects: int = MAX_CANDIDATES,
) -> DataFrame | None:
    """Return the keys that may have at least ``min_count`` rows in any table, with a count column named for each table.

    Returns None after a single pass if there are no candidates. Otherwise a second pass counts them exactly. With
    more than ``most_suspects`` candidates, the counts are sketch estimates, which are never zero. Null counts as a key.
    """
    keys = union_by_name(
        df.select(*on, F.lit(name).alias("_table")) for name, df in tables.items()
    )

    def count_by_key(df: DataFrame, weight: float) -> DataFrame:
        return df.groupBy(*on).agg(
            *(
                (F.count_if(F.col("_table") == name) * weight).alias(name)
                for name in tables
            )
        )

    rate = min(1.0, EXPECTED_SAMPLE_HITS / min_count)
    key_hash = F.xxhash64(*on)
    candidates = count_by_key(keys.sample(rate, seed=0), 1 / rate).where(
        F.greatest(*tables, F.lit(0)) >= min_count / 2
    )
    hashes = (
        candidates.select(key_hash.alias("_hash")).limit(most_suspects + 1).toArrow()
    )
    if not len(hashes):
        return None
    if len(hashes) > most_suspects:
        return candidates.withColumns(
            {name: F.greatest(name, F.lit(1.0)) for name in tables}
        )
    broadcast_hashes = F.broadcast(keys.sparkSession.createDataFrame(hashes))
    return count_by_key(
        keys.join(broadcast_hashes, key_hash == F.col("_hash"), "left_semi"), 1.0
    )
