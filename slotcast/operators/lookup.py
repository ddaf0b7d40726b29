"""Many-to-one left joins that handle lookup tables of any size and skewed join keys.

The size of each lookup table is estimated first. The smallest tables are broadcast until a fixed byte
budget is used up. The rest use a shuffle join, with hot keys salted across many tasks. Large tables
with the same leading key column, such as those keyed by cell, cell and hour, and cell and weekday, share
one shuffle of the input, and a single join if there are enough of them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    lit,
    octet_length,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType

from slotcast.functions.categorical import MISSING_KEY
from slotcast.functions.numeric import total
from slotcast.operators.projection import prevent_projection_fusion
from slotcast.operators.skew import find_hot_keys, salt_count_sql
from slotcast.session import concurrently
from slotcast.sources.storage import materialize

BROADCAST_BUDGET_SETTING = "spark.slotcast.broadcastBudgetBytes"
DEFAULT_BROADCAST_BUDGET = 128 * 2**20

# Maximum number of input rows whose 8-byte key hashes may be broadcast to prefilter a large table.
MAX_PROBE_ROWS = 1_000_000

# A large table is shuffled by its leading key alone if no value of that key has more candidate rows than this.
MAX_CANDIDATES = 64

# With at least this many large tables on the same leading key, merging them is cheaper than joining each separately.
MIN_TABLES_TO_MERGE = 3

# Values of these types are equal if and only if their string representations are equal.
_TEXT_SAFE_TYPES = {"string", "tinyint", "smallint", "int", "bigint"}

_ROW_OVERHEAD_BYTES = 48

# Number of joins on wide rows that fit in one generated method under the JIT size limit; see ``projection``.
_JOINS_PER_METHOD = 9
_JOINS_PER_WIDE_METHOD = 7


@dataclass(frozen=True)
class Lookup:
    """A lookup table with one row per key, and its estimated size in memory.

    Key columns have the same names as the input columns they join to, and are either the same type or strings.
    A null key matches only a null key; with ``spells_nulls`` the table stores nulls as the ``key_text`` placeholder.
    """

    table: DataFrame
    keys: tuple[str, ...]
    n_bytes: int
    spells_nulls: bool = False

    @classmethod
    def of(cls, table: DataFrame, keys: Sequence[str]) -> Lookup:
        """Materialize ``table`` and estimate its size."""
        return cls.of_stored(materialize(table), keys)

    @classmethod
    def of_stored(cls, table: DataFrame, keys: Sequence[str]) -> Lookup:
        """Wrap a table that is cheap to re-read and estimate its size."""
        return cls(
            table, tuple(keys), table.agg(estimate_hash_table_bytes(table)).first()[0]
        )


def estimate_hash_table_bytes(table: DataFrame) -> Column:
    """Return an aggregate that estimates the hash table size in bytes for numeric, string and numeric array columns."""
    sizes = [lit(_ROW_OVERHEAD_BYTES + 8 * len(table.columns)).cast("bigint")]
    for field in table.schema:
        if isinstance(field.dataType, StringType):
            sizes.append(coalesce(octet_length(field.name) + 7, lit(0)))
        elif isinstance(field.dataType, ArrayType):
            sizes.append(coalesce(array_size(field.name) * 8 + 16, lit(0)))
    return coalesce(F.sum(total(sizes)), lit(0))


def measure_lookup_sizes(table: DataFrame, name_column: str) -> dict[str, int]:
    """Estimate, in one scan, the sizes of a small number of stacked lookup tables identified by ``name_column``."""
    sizes = table.groupBy(name_column).agg(
        estimate_hash_table_bytes(table.drop(name_column))
    )
    return {name: n_bytes for name, n_bytes in sizes.collect()}


def broadcast_budget(spark: SparkSession) -> int:
    """Return the number of bytes one ``lookup_join`` may broadcast. Tables beyond the budget use a shuffle join."""
    return int(spark.conf.get(BROADCAST_BUDGET_SETTING, str(DEFAULT_BROADCAST_BUDGET)))


def lookup_join(
    df: DataFrame, lookups: Sequence[Lookup], costly: bool = False
) -> DataFrame:
    """Left join the value columns of every lookup to ``df``, with nulls for unmatched keys.

    A shuffle join first counts and samples the input keys; set ``costly`` to materialize an expensive input
    beforehand. Filter ``df`` first, because filters on the result are not pushed down through a shuffle join.
    """
    remaining_budget = broadcast_budget(df.sparkSession)
    column_types = dict(df.dtypes)
    broadcast_lookups, shuffle_lookups = [], []
    for lookup in sorted(lookups, key=lambda lookup: lookup.n_bytes):
        remaining_budget -= lookup.n_bytes
        (broadcast_lookups if remaining_budget >= 0 else shuffle_lookups).append(lookup)

    # Run the shuffle joins first, while the rows are still narrow.
    if shuffle_lookups:
        shuffle_keys = concurrently(
            df.sparkSession,
            [partial(_choose_shuffle_keys, lookup) for lookup in shuffle_lookups],
        )
        hashed_lookups = [
            _HashedLookup.of(*pair, column_types)
            for pair in zip(shuffle_lookups, shuffle_keys, strict=True)
        ]
        df = _join_salted(materialize(df) if costly else df, hashed_lookups)
    # A sort-merge join takes up much of its generated method, and widens the rows for subsequent methods.
    first_barrier, step = (
        (1, _JOINS_PER_WIDE_METHOD)
        if shuffle_lookups
        else (_JOINS_PER_METHOD, _JOINS_PER_METHOD)
    )
    for i, lookup in enumerate(broadcast_lookups):
        if i in range(first_barrier, len(broadcast_lookups), step):
            df = prevent_projection_fusion(df)
        hashed = _HashedLookup.of(lookup, lookup.keys, column_types)
        df = hashed.join(df, broadcast(hashed.table), hashed.row_hash)
    return df


def semi_join_lookup(df: DataFrame, lookup: Lookup) -> DataFrame:
    """Return the rows of ``df`` whose key exists in the lookup."""
    flag_lookup = replace(
        lookup, table=lookup.table.select(*lookup.keys, lit(True).alias("_listed"))
    )
    return lookup_join(df, [flag_lookup]).filter("_listed").drop("_listed")


def prefilter_by_keys(
    table: DataFrame,
    table_keys: Sequence[str],
    probe_df: DataFrame,
    probe_keys: Sequence[Column],
) -> DataFrame:
    """Drop table rows that cannot match, without a shuffle. ``probe_df`` must have at most ``MAX_PROBE_ROWS`` rows."""
    probe_hashes = probe_df.select(xxhash64(*probe_keys).alias("_wanted"))
    return table.join(
        broadcast(probe_hashes), xxhash64(*table_keys) == col("_wanted"), "left_semi"
    )


@dataclass(frozen=True)
class _HashedLookup:
    """A lookup prepared for joining on its key hash, since a single long is the fastest key to probe and sort.

    ``row_hash`` is the SQL for an input row's key hash, and ``same_key`` is the predicate that checks the full key.
    ``row_keys`` holds the input-side SQL expressions compared with ``key_columns``. ``shared_key`` is the name and
    type of the leading key, if the table can be merged with others on it.
    """

    table: DataFrame
    key_columns: Sequence[str]
    row_hash: str
    same_key: str
    row_keys: Sequence[str] = ()
    shared_key: tuple[str, str] | None = None

    @classmethod
    def of(
        cls, lookup: Lookup, hashed_keys: Sequence[str], column_types: Mapping[str, str]
    ) -> _HashedLookup:
        table = lookup.table
        key_casts = {}
        table_hash_args = []
        row_hash_args = []
        row_keys = []
        for i, key in enumerate(lookup.keys):
            column, alias, dtype = f"`{key}`", f"_table_key_{i}", column_types[key]
            key_casts[alias] = f"try_cast({column} AS {dtype})"
            if key in hashed_keys:
                table_hash_args.append(_null_safe_key_sql(key_casts[alias], dtype))
                row_hash_args.append(_null_safe_key_sql(column, dtype))
            row_keys.append(
                _null_safe_key_sql(column, dtype) if lookup.spells_nulls else column
            )
            if lookup.spells_nulls and dtype != "string":
                # Drop strings that fail the cast, so that only the null placeholder becomes a null key.
                table = table.filter(
                    f"{column} = '{MISSING_KEY}' OR {key_casts[alias]} IS NOT NULL"
                )
        key_exprs = [f"{expr} AS {alias}" for alias, expr in key_casts.items()]
        table = table.selectExpr(
            "*", *key_exprs, f"xxhash64({', '.join(table_hash_args)}) AS _table_hash"
        )
        row_hash = f"xxhash64({', '.join(row_hash_args)})"
        same_key = " AND ".join(map(_equality_filter_sql, key_casts, row_keys))
        is_mergeable = (
            len(lookup.keys) <= 2
            and {column_types[key] for key in lookup.keys} <= _TEXT_SAFE_TYPES
        )
        shared_key = (
            (hashed_keys[0], column_types[hashed_keys[0]])
            if is_mergeable and len(hashed_keys) == 1
            else None
        )
        return cls(
            table.drop(*lookup.keys),
            list(key_casts),
            row_hash,
            same_key,
            row_keys,
            shared_key,
        )

    @property
    def value_columns(self) -> list[str]:
        return [
            name
            for name in self.table.columns
            if name not in (*self.key_columns, "_table_hash")
        ]

    def join(self, df: DataFrame, table: DataFrame, row_hash: str) -> DataFrame:
        condition = F.expr(f"{row_hash} = _table_hash AND {self.same_key}")
        return df.join(table, condition, "left").drop("_table_hash", *self.key_columns)


def _choose_shuffle_keys(lookup: Lookup) -> tuple[str, ...]:
    """Return the leading key if none of its values has more than ``MAX_CANDIDATES`` rows, otherwise the full key."""
    if len(lookup.keys) == 1:
        return lookup.keys
    oversized_groups = (
        lookup.table.groupBy(lookup.keys[0])
        .count()
        .filter(col("count") > MAX_CANDIDATES)
    )
    return lookup.keys[:1] if oversized_groups.isEmpty() else lookup.keys


def _equality_filter_sql(left: str, right: str) -> str:
    """Build a null-safe equality check. ``coalesce`` keeps it a residual filter rather than part of the join key."""
    return f"coalesce({left} = {right}, {left} IS NULL AND {right} IS NULL)"


def _null_safe_key_sql(value: str, kind: str) -> str:
    """Replace a null string key with its placeholder, so that all tables on that key can share a shuffle."""
    return f"coalesce({value}, '{MISSING_KEY}')" if kind == "string" else value


def _join_salted(df: DataFrame, lookups: Sequence[_HashedLookup]) -> DataFrame:
    """Run salted joins, shuffling ``df`` once per distinct hash expression. Only hot-key lookup rows are replicated."""
    lookups_by_hash = defaultdict(list)
    for hashed in lookups:
        lookups_by_hash[hashed.row_hash].append(hashed)

    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_rows = df.count()
    hot_keys_per_hash = find_hot_keys(
        df, n_rows, list(lookups_by_hash), share=1 / (4 * n_partitions)
    )

    # Salts are deterministic across task retries; including the partition ID also spreads out duplicate rows.
    joined = df.withColumn(
        "_salt", F.hash(spark_partition_id(), *_get_hashable_columns(df))
    )
    for (row_hash, group), hot_keys in zip(
        lookups_by_hash.items(), hot_keys_per_hash, strict=True
    ):
        salt = f"pmod(_salt, {salt_count_sql(row_hash, hot_keys, n_partitions)})"
        joined = joined.withColumn("_row_hash", F.expr(f"{row_hash} ^ {salt}"))
        explode_salts = f"explode(sequence(0, {salt_count_sql('_table_hash', hot_keys, n_partitions)} - 1)) AS _copy"
        for hashed, value_exprs in _merge_lookups(group):
            table = hashed.table
            if n_rows <= MAX_PROBE_ROWS:
                table = prefilter_by_keys(
                    table, ["_table_hash"], df, [F.expr(row_hash)]
                )
            salted = table.selectExpr("*", explode_salts).withColumn(
                "_table_hash", F.expr("_table_hash ^ _copy")
            )
            if value_exprs:
                entries_df = _collect_entries_by_key(salted, len(group))
                joined = hashed.join(joined, entries_df.hint("merge"), "_row_hash")
                joined = joined.selectExpr("*", *value_exprs).drop(*entries_df.columns)
            else:
                joined = hashed.join(
                    joined, salted.drop("_copy").hint("merge"), "_row_hash"
                )
    return joined.drop("_salt", "_row_hash")


def _merge_lookups(
    group: Sequence[_HashedLookup],
) -> list[tuple[_HashedLookup, list[str]]]:
    """Return the lookups unchanged, or unioned into one along with SQL to extract each value from its collected entries.

    Each sort-merge join copies all columns of every row, which costs far more than searching a key's few entries.
    """
    shared_key = group[0].shared_key
    if len(group) < MIN_TABLES_TO_MERGE or not all(
        hashed.shared_key and hashed.value_columns for hashed in group
    ):
        return [(hashed, []) for hashed in group]

    (key_name, dtype), entry_dfs, value_exprs = shared_key, [], []
    for i, hashed in enumerate(group):
        fields = [f"`{column}`" for column in hashed.value_columns]
        entry = f"struct({_entry_key_sql(*hashed.key_columns)} AS _key, {', '.join(fields)}) AS _entry_{i}"
        entry_dfs.append(
            hashed.table.selectExpr(
                "_table_hash",
                f"{_null_safe_key_sql('_table_key_0', dtype)} AS _shared",
                entry,
            )
        )
        position = (
            f"int(array_position(_keys_{i}, {_entry_key_sql(*hashed.row_keys)})) - 1"
        )
        value_exprs += [
            f"get(_entries_{i}, {position}).{field} AS {field}" for field in fields
        ]
    stacked = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), entry_dfs
    )
    # A coalesced string key is non-nullable, so an equality would become part of the join key and add a shuffle.
    row_key = _null_safe_key_sql(f"`{key_name}`", dtype)
    same_key = f"coalesce(_shared >= {row_key} AND _shared <= {row_key}, _shared IS NULL AND {row_key} IS NULL)"
    return [
        (_HashedLookup(stacked, ["_shared"], group[0].row_hash, same_key), value_exprs)
    ]


def _entry_key_sql(first_key: str, second_key: str = "''") -> str:
    """Build SQL for a string that identifies an entry within its leading key, distinguishing null from its placeholder."""
    return f"coalesce(concat(if({first_key} IS NULL, 'a', 'b'), string({second_key})), if({first_key} IS NULL, 'c', 'd'))"


def _collect_entries_by_key(stacked: DataFrame, n_tables: int) -> DataFrame:
    """Collect each table's few entries into one row per leading key and salt. The join reuses this shuffle."""
    entries = [
        collect_list(f"_entry_{i}").alias(f"_entries_{i}") for i in range(n_tables)
    ]
    entries_df = (
        stacked.repartition("_table_hash")
        .groupBy("_table_hash", "_shared")
        .agg(*entries)
    )
    return entries_df.withColumns(
        {f"_keys_{i}": col(f"_entries_{i}._key") for i in range(n_tables)}
    )


def _get_hashable_columns(df: DataFrame) -> list[str]:
    return [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
