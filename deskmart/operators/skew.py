"""Skew-aware joins and transforms. Strategies are chosen by measured size and affect only performance, not results."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from deskmart.functions.expressions import ROWS, array_of, is_in
from deskmart.functions.ratios import total
from deskmart.operators.combine import aggregate, derive, null_safe_join
from deskmart.session import materialize

BUSY_ROWS_SETTING = "spark.deskmart.busyKeyRows"
BUSY_ROWS = 10_000
BROADCAST_BYTES_SETTING = "spark.deskmart.broadcastBytes"
BROADCAST_BYTES = 32 * 2**20

# Any key outside the N most frequent holds at most 1/N of the rows.
_MAX_HOT_KEYS = 8192

# A key is hot only if it also exceeds this fraction of an average shuffle partition.
_PARTITION_SHARE = 0.25

# Estimated memory overhead per field, on top of the length of its value as a string.
_FIELD_BYTES = 16

# Bloom filter sizing: these keys per 64-bit word and bits per key give a false positive rate of about 1 in 200.
_KEYS_PER_WORD, _BITS_PER_KEY = 4, 4

Transform = Callable[[DataFrame], DataFrame]


def transform_by_skew(
    df: DataFrame, keys: Sequence[str], ordinary: Transform, busy: Transform
) -> DataFrame:
    """Apply `busy` to rows with hot keys and `ordinary` to the rest, and union the results.

    Spreading one key over many tasks takes several shuffles, which is unnecessary for most keys.
    `ordinary` receives its input already partitioned by key, so all its per-key windows and
    aggregations reuse that one shuffle. The two transforms must be logically equivalent.
    """
    hot_key_splits = _find_hot_keys(df, keys)
    if not hot_key_splits:
        return ordinary(df.repartition(*keys))
    is_hot = is_in(_digest(keys), hot_key_splits)
    return ordinary(df.filter(f"NOT {is_hot}").repartition(*keys)).unionByName(
        busy(df.filter(is_hot))
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a skewed `df` to a `lookup_df` with one row per key, using an inner, left, semi or anti join.

    A small lookup table is broadcast explicitly, because Spark would only discover its size after
    shuffling `df`. A larger one is shuffled, with hot keys salted so that no task gets all rows of
    a hot key. `lookup_df` is read twice and should be materialized. The join is null-safe.
    """
    if _size_in_bytes(lookup_df) <= _broadcast_threshold(df):
        return null_safe_join(df, broadcast(lookup_df), keys, how)
    hot_key_splits = _find_hot_keys(df, keys)
    if not hot_key_splits:
        return null_safe_join(df, lookup_df, keys, how)

    num_splits = f"map_from_arrays({array_of(hot_key_splits)}, {array_of(hot_key_splits.values())})[{_digest(keys)}]"
    num_salts = f"if({is_in(_digest(keys), hot_key_splits)}, {num_splits}, 1)"
    # Salting by partition ID also spreads exact duplicates and, unlike a random salt, is stable across retries.
    salted_df = derive(df, _salt=f"spark_partition_id() % {num_salts}")
    replicated_df = derive(lookup_df, _salt=f"explode(sequence(0, {num_salts} - 1))")
    return null_safe_join(
        salted_df, replicated_df.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


def semi_join(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Semi join via `lookup_join` on all columns of a large `lookup_df`, shuffling only rows that pass a Bloom filter."""
    candidates, _ = _split_by_bloom_filter(df, lookup_df)
    return lookup_join(
        materialize(candidates), lookup_df, lookup_df.columns, "left_semi"
    )


def anti_join(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Anti join like `lookup_join` on all columns of `lookup_df`. Reading the result requires no shuffle.

    If `lookup_df` is too large to broadcast, rows that pass a Bloom filter are joined to it once
    and the false positives are materialized. All other rows bypass the shuffle.
    """
    if fits_broadcast(lookup_df):
        return null_safe_join(df, broadcast(lookup_df), lookup_df.columns, "left_anti")
    candidates, unmatched = _split_by_bloom_filter(df, lookup_df)
    return unmatched.unionByName(
        materialize(lookup_join(candidates, lookup_df, lookup_df.columns, "left_anti"))
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the broadcast threshold."""
    return _size_in_bytes(df) <= _broadcast_threshold(df)


def hot_key_threshold(df: DataFrame) -> int:
    """Return the row count up to which a key can always be processed by a single task."""
    return _get_int_setting(df, BUSY_ROWS_SETTING, BUSY_ROWS)


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the hash of each hot key to the number of splits needed to remove its skew.

    The total number of splits is at most a few per shuffle partition, regardless of table size.
    """
    key_counts = aggregate(df, [f"{_digest(keys)} AS digest"], size=ROWS)
    top_keys = (
        key_counts.filter(f"size > {hot_key_threshold(df)}")
        .orderBy(desc("size"))
        .take(_MAX_HOT_KEYS)
    )
    if not top_keys:
        return {}
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    split_size = max(
        hot_key_threshold(df), _PARTITION_SHARE * df.count() / num_partitions
    )
    return {
        key_hash: math.ceil(size / split_size)
        for key_hash, size in top_keys
        if size > split_size
    }


def _split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that may match a key in `lookup_df` and rows that definitely do not.

    The Bloom filter is a table of 64-bit words small enough to broadcast. Each key sets a few bits
    in one word, and a row can match only if all bits for its key are set.
    """
    keys = lookup_df.columns
    # Equal values of different types hash differently, so skip the filter on a type mismatch.
    if df.select(*keys).dtypes != lookup_df.dtypes:
        return df, df.limit(0)
    num_words = max(
        1,
        min(
            lookup_df.count() // _KEYS_PER_WORD,
            _broadcast_threshold(lookup_df) // (2 * _FIELD_BYTES),
        ),
    )
    word_index = f"pmod(shiftright(_digest, {6 * _BITS_PER_KEY}), {num_words})"
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftright(_digest, {6 * i}) & 63))"
        for i in range(_BITS_PER_KEY)
    )
    bloom_filter = aggregate(
        derive(lookup_df, _digest=_digest(keys)),
        [f"{word_index} AS _word"],
        _bits=f"bit_or({bit_mask})",
    )
    probed_df = derive(df, _digest=_digest(keys), _word=word_index).join(
        broadcast(materialize(bloom_filter)), "_word", "left"
    )
    unset_bits = f"(({bit_mask}) & ~coalesce(_bits, 0))"
    return probed_df.filter(f"{unset_bits} = 0").select(*df.columns), probed_df.filter(
        f"{unset_bits} != 0"
    ).select(*df.columns)


def _digest(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"


def _size_in_bytes(df: DataFrame) -> int:
    row_bytes = f"{_FIELD_BYTES * len(df.columns)} + octet_length(string(struct(*)))"
    [(size,)] = df.selectExpr(total(row_bytes)).collect()
    return size


def _broadcast_threshold(df: DataFrame) -> int:
    return _get_int_setting(df, BROADCAST_BYTES_SETTING, BROADCAST_BYTES)


def _get_int_setting(df: DataFrame, name: str, default: int) -> int:
    return int(df.sparkSession.conf.get(name, str(default)))
