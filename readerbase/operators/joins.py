"""Skew-resistant joins for tables dominated by a hot key or by null keys."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from readerbase.functions import literals
from readerbase.operators.frames import aggregate, estimated_bytes, project

ROWS_PER_SALT_BUCKET = 2_000
MAX_SALT_BUCKETS = 20_000
# Any key outside this many most frequent keys has under 0.01% of the rows and is not salted.
MAX_HOT_KEYS = 10_000
# A longer IN list would match nearly every bloom filter, so a join is used instead.
MAX_PUSHED_VALUES = 500
# Above these limits, keys and fingerprints fall back to a shuffle join with the same result.
MAX_BROADCAST_KEYS = 500_000
MAX_BROADCAST_FINGERPRINTS = 2_500_000
# Up to this estimated size, joining the keys directly is faster than pre-filtering them.
FEW_KEYS_BYTES = 1 << 20


class KeyFilter:
    """Filters a DataFrame to the rows whose key is in the single-column DataFrame ``wanted``.

    Small key sets become a pushed-down predicate, which prunes buckets and skips row groups using
    their bloom filters. Larger sets use a join with the same result. Null keys never match.
    """

    def __init__(self, wanted: DataFrame) -> None:
        [self._column] = wanted.columns
        self.wanted = wanted.dropna().distinct()
        self._first = [value for (value,) in self.wanted.take(MAX_PUSHED_VALUES + 1)]

    def __bool__(self) -> bool:
        return bool(self._first)

    def of(self, df: DataFrame) -> DataFrame:
        if len(self._first) <= MAX_PUSHED_VALUES:
            return df.filter(f"{self._column} IN ({literals(self._first) or 'NULL'})")
        flagged = flag_members(
            df, self.wanted, self._column, "is_wanted", df.columns[0]
        )
        return flagged.filter("is_wanted").drop("is_wanted")


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``rows`` are within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def lookup_join(
    facts: DataFrame, table: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left-join ``table``, which has at most one row per ``key``, onto ``facts``.

    A table within the broadcast threshold needs no shuffle. Otherwise, each hot key is salted by
    the ``spread_by`` columns of ``facts``, and its lookup row is replicated to every salt bucket.
    Rows with a null key never match and are distributed evenly.
    """
    if fits_broadcast(table):
        return facts.join(table, key, "left")
    hot_keys = broadcast(_find_hot_keys(facts, key))
    num_buckets = f"if({key} IS NULL, {MAX_SALT_BUCKETS}, coalesce(key_slices, 1))"
    # Include the input partition ID in the hash so that identical rows are also distributed.
    salt = f"pmod(xxhash64({spread_by}, spark_partition_id()), {num_buckets})"
    all_salts = "explode(sequence(0L, coalesce(key_slices, 1) - 1))"
    salted = project(
        facts.join(hot_keys, key, "left"), "* EXCEPT (key_slices)", key_slice=salt
    )
    replicated = project(
        table.join(hot_keys, key, "left"), "* EXCEPT (key_slices)", key_slice=all_salts
    )
    return salted.join(replicated, [key, "key_slice"], "left").drop("key_slice")


def flag_members(
    facts: DataFrame, members: DataFrame, key: str, flag_col: str, spread_by: str
) -> DataFrame:
    """Add a boolean ``flag_col`` marking rows whose ``key`` is in the distinct ``members``."""
    joined = lookup_join(
        facts, project(members, key, **{flag_col: "true"}), key, spread_by
    )
    return project(joined, *facts.columns, **{flag_col: f"{flag_col} IS NOT NULL"})


def fingerprint(key: str) -> str:
    """Return a SQL expression for a 40-bit hash of ``key``. Collisions are rare but possible."""
    return f"shiftrightunsigned(xxhash64({key}), 24)"


def anti_join_keys(
    df: DataFrame,
    size: int,
    keys: DataFrame,
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the rows of ``df`` whose first column is not in ``keys``. Null keys never match.

    ``size`` is the row count of ``df``. Usually few of its keys already exist or, in a replay, few
    are new. That small set is computed first and broadcast to avoid shuffling full rows.
    ``materialize`` ensures that an intermediate result is computed only once.
    """
    [key] = keys.columns
    is_small = size <= MAX_BROADCAST_KEYS
    if estimated_bytes(keys) <= FEW_KEYS_BYTES and (is_small or fits_broadcast(keys)):
        return df.join(keys, key, "left_anti")
    if is_small or not _is_likely_replay(df, keys):
        hashes, key_hashes = (
            project(side, fingerprint=fingerprint(key)) for side in (df, keys)
        )
        if not is_small:
            hashes = materialize(hashes.join(key_hashes, "fingerprint", "left_semi"))
        if is_small or hashes.count() <= MAX_BROADCAST_KEYS:
            hash_match = expr(f"fingerprint = {fingerprint(key)}")
            candidates = materialize(
                keys.join(broadcast(hashes), hash_match, "left_semi").distinct()
            )
            return df.join(broadcast(candidates), key, "left_anti")
    new_keys = materialize(
        project(df.select(key).join(keys, key, "left_anti"), new_key=key)
    )
    if new_keys.count() <= MAX_BROADCAST_KEYS:
        new_keys = broadcast(new_keys)
    return materialize(df.join(new_keys, expr(f"{key} <=> new_key"), "left_semi"))


def _is_likely_replay(df: DataFrame, keys: DataFrame) -> bool:
    """Return whether most leading rows are in ``keys``. Affects the join strategy, not results."""
    sample_filter = KeyFilter(df.select(*keys.columns).limit(MAX_PUSHED_VALUES))
    return 2 * sample_filter.of(keys).count() > MAX_PUSHED_VALUES


def _find_hot_keys(facts: DataFrame, key: str) -> DataFrame:
    """Return the most frequent keys that need salting, with their salt bucket counts."""
    num_buckets = f"least(count(*) DIV {ROWS_PER_SALT_BUCKET} + 1, {MAX_SALT_BUCKETS})"
    hot_keys = aggregate(facts, key, key_slices=num_buckets).filter("key_slices > 1")
    return hot_keys.orderBy(desc("key_slices"), key).limit(MAX_HOT_KEYS)
