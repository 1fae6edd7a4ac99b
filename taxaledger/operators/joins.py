"""Join helpers that check broadcast sizes and salt hot keys to mitigate skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    explode_outer,
    floor,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from taxaledger.functions.logic import any_of
from taxaledger.operators.frames import union_tables
from taxaledger.session import shuffle_partitions
from taxaledger.workspace import materialize, materialize_and_measure

# A key is salted if it has at least this many rows and is among the most frequent. Any other key
# has few rows or under 0.1% of the total, and is joined without salting.
HOT_KEY_ROWS = 10_000
MAX_HOT_KEYS = 1_000
MAX_SALTS = 1_024

_KEY = "_key"
_SALT = "_salt"


def fits_broadcast(rows: DataFrame, max_bytes: int | None = None) -> bool:
    """Return whether `rows` fits in `max_bytes`, by default the session's broadcast threshold.

    Spark's estimate is based on compressed file sizes. That is enough to rule out a broadcast, but
    strings can be 1,000 times larger uncompressed, so variable-width columns are also measured.
    """
    if max_bytes is None:
        max_bytes = _broadcast_threshold(rows)
    return (
        _estimated_bytes(rows) <= max_bytes and _variable_width_bytes(rows) <= max_bytes
    )


def is_estimated_small(rows: DataFrame, max_bytes: int | None = None) -> bool:
    """Return whether Spark's estimate is within `max_bytes`. It can undercount repeated strings."""
    return _estimated_bytes(rows) <= (
        _broadcast_threshold(rows) if max_bytes is None else max_bytes
    )


def measured(rows: DataFrame) -> DataFrame:
    """Materialize `rows` if it seems too big to broadcast; estimates ignore filters and grouping."""
    return rows if is_estimated_small(rows) else materialize(rows, "measured")


def shuffle_join(
    left: DataFrame, right: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Sort-merge join tables with no hot keys, avoiding a broadcast regardless of file sizes."""
    return left.join(
        right.hint("merge"), keys if isinstance(keys, str) else list(keys), how
    )


def size_aware_left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], max_bytes: int
) -> DataFrame:
    """Left-join tables with no hot keys, broadcasting `right` if it fits in `max_bytes`.

    `right` is materialized and its uncompressed size is measured in a single pass.
    """
    size_expr = zeroifnull(F.sum(octet_length(to_json(struct("*")))))
    materialized, size = materialize_and_measure(right, "join-side", size_expr)
    return left.join(
        materialized.hint("broadcast" if size <= max_bytes else "merge"),
        list(keys),
        "left",
    )


def skew_aware_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    broadcast_limit: int | None = None,
    frequency: str | None = None,
    counted_in: DataFrame | None = None,
) -> DataFrame:
    """Equi-join `facts`, whose join keys may be heavily skewed, to `dimension`.

    The dimension is broadcast if it is small enough. Otherwise, hot keys are detected, their fact
    rows are salted and their dimension rows are replicated for every salt value.

    Detection scans `facts`, or `counted_in`, a cheaper table with the same keys. That scan is
    skipped if `frequency` names a dimension column holding each key's fact count. If `facts` is
    the small side, the dimension is filtered to matching keys before the shuffle. Hot keys cannot
    be detected in a stream, so join each micro-batch separately if skew is a concern.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    keys = [keys] if isinstance(keys, str) else list(keys)
    if fits_broadcast(dimension, broadcast_limit):
        return facts.join(broadcast(dimension), keys, how)
    if facts.isStreaming:
        return shuffle_join(facts, dimension, keys, how)

    key_hash = xxhash64(
        *(col(key).try_cast(facts.schema[key].dataType) for key in keys)
    )
    if frequency:
        counts = dimension.select(
            key_hash.alias("value"), col(frequency).alias("count")
        )
    else:
        counts = (counted_in or facts).groupBy(key_hash.alias("value")).count()
    hot_hashes = find_hot_keys(counts)
    if not frequency and is_estimated_small(facts):
        fact_hashes = broadcast(counts.select(col("value").alias(_KEY)))
        dimension = dimension.join(fact_hashes, key_hash == col(_KEY), "left_semi")
    if not hot_hashes:
        return shuffle_join(facts, dimension, keys, how)

    is_hot = key_hash.isin(hot_hashes)
    num_salts = _salt_count(facts)
    # A random salt would change on task retry. Row ids and the partition id are stable, and the
    # partition id spreads even identical rows across salts.
    id_cols = (f"`{name}`" for name, data_type in facts.dtypes if data_type == "bigint")
    fact_salt = when(
        is_hot, pmod(F.hash(spark_partition_id(), *id_cols), num_salts)
    ).otherwise(0)
    dimension_salt = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    salted = facts.withColumn(_SALT, fact_salt), dimension.withColumn(
        _SALT, dimension_salt
    )
    return shuffle_join(*salted, [*keys, _SALT], how).drop(_SALT)


def find_hot_keys(counts: DataFrame) -> list[int]:
    """Return each `value` with a `count` of at least `HOT_KEY_ROWS`, up to `MAX_HOT_KEYS`."""
    hot_keys = counts.filter(col("count") >= HOT_KEY_ROWS).orderBy(desc("count"))
    return [row.value for row in hot_keys.take(MAX_HOT_KEYS)]


def find_hot_taxa(rows: DataFrame) -> list[int | None]:
    """Return the `cd_ref` values, including null, that are frequent enough to cause skew."""
    return find_hot_keys(rows.groupBy(col("cd_ref").alias("value")).count())


def null_safe_full_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Full outer join two tables with one row per key, using null-safe key equality.

    Non-key columns present in both tables are kept from each side and renamed with `suffixes`.
    """
    shared_cols = (set(left.columns) & set(right.columns)) - set(keys)
    left, right = (
        _pack_keys(
            side.withColumnsRenamed({name: name + suffix for name in shared_cols}), keys
        )
        for side, suffix in zip((left, right), suffixes)
    )
    return _unpack_keys(left.join(right, _KEY, "full"))


def join_combinations(
    base: DataFrame, additions: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Return the Cartesian product of the alternative values for each key.

    `base` has one row per key. Each addition has any number of rows per key and provides
    alternatives for its own subset of the base columns. The base values for those columns count
    as one more alternative unless they are all null. Keys are compared with null-safe equality.

    The result can be far larger than the inputs, so the rows of each key are salted into buckets
    that are processed independently.
    """
    if not additions:
        return base
    salt_cols = [f"_slice_{index}" for index in range(len(additions))]
    salted = [
        _salt_duplicate_rows(addition, keys, name)
        for addition, name in zip(additions, salt_cols)
    ]
    salts_by_key = (
        union_tables(df.select(_KEY, name) for df, name in zip(salted, salt_cols))
        .groupBy(_KEY)
        .agg(*(collect_set(name).alias(name) for name in salt_cols))
    )
    column_groups = [addition.drop(*keys).columns for addition in additions]

    result = _pack_keys(base, keys).join(salts_by_key, _KEY, "full")
    for name, value_cols in zip(salt_cols, column_groups):
        # A null salt matches no added row, so it represents the base values.
        has_base_values = any_of(col(column).isNotNull() for column in value_cols)
        with_null_salt = when(
            has_base_values, array_append(name, lit(None).cast("int"))
        )
        result = result.withColumn(
            name, explode_outer(with_null_salt.otherwise(col(name)))
        )

    for df, name, value_cols in zip(salted, salt_cols, column_groups):
        if name == salt_cols[-1]:
            # The last join reuses this shuffle. An explicit partition count stops AQE from
            # coalescing partitions based on the input size.
            result = result.repartition(
                shuffle_partitions(base.sparkSession), _KEY, name
            )
        is_base = col(name).isNull()
        values = {
            c: when(is_base, col(c)).otherwise(col("_added")[c]) for c in value_cols
        }
        result = repeat_rows(
            shuffle_join(result, df, [_KEY, name]), coalesce("_copies", lit(1))
        )
        result = result.withColumns(values).drop(name, "_added", "_copies")
    return _unpack_keys(result)


def repeat_rows(rows: DataFrame, num_copies: Column) -> DataFrame:
    """Return `num_copies` copies of each row. The count must be at least 1."""
    return rows.withColumn("_copy", explode(sequence(lit(1), num_copies))).drop("_copy")


def _salt_duplicate_rows(
    rows: DataFrame, keys: Sequence[str], salt_col: str
) -> DataFrame:
    """Count identical rows and distribute the copies round-robin over consecutive salt buckets."""
    num_salts = _salt_count(rows)
    num_copies = col("count")
    offset = col("_turn")
    values = struct(*rows.drop(*keys).columns)
    return (
        rows.groupBy(*rows.columns)
        .count()
        .withColumn(
            "_turn", explode(sequence(lit(1), least(num_copies, lit(num_salts))))
        )
        .select(
            struct(*keys).alias(_KEY),
            pmod(F.hash(values) + offset, num_salts).cast("int").alias(salt_col),
            values.alias("_added"),
            (floor((num_copies - offset) / num_salts) + 1).alias("_copies"),
        )
    )


def _broadcast_threshold(rows: DataFrame) -> int:
    return rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def _estimated_bytes(rows: DataFrame) -> int:
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _variable_width_bytes(rows: DataFrame) -> int:
    """Return the uncompressed size in bytes of all string, binary and nested values."""
    sizes = []
    for name, data_type in rows.dtypes:
        if data_type.startswith(("string", "binary")):
            sizes.append(F.sum(octet_length(f"`{name}`") + 8))
        elif data_type.startswith(("array", "map", "struct")):
            sizes.append(F.sum(octet_length(to_json(f"`{name}`")) + 8))
    return sum(size or 0 for size in rows.agg(*sizes).first()) if sizes else 0


def _salt_count(rows: DataFrame) -> int:
    return min(8 * shuffle_partitions(rows.sparkSession), MAX_SALTS)


def _pack_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pack the join keys into one struct, since struct equality is null-safe for its fields."""
    return rows.select(struct(*keys).alias(_KEY), *rows.drop(*keys).columns)


def _unpack_keys(rows: DataFrame) -> DataFrame:
    return rows.select(f"{_KEY}.*", *rows.drop(_KEY).columns)
