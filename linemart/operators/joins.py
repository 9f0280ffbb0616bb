"""Join shapes of the mart that are more than a single ``DataFrame.join`` call."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linemart.operators.filters import live_rows

#: Size of the bit map of keys, as a power of two.
MARK_BITS = 26


def lookup_frame(spark: SparkSession, pairs: Sequence[tuple[str, str]],
                 names: tuple[str, str]) -> DataFrame:
    """A two-column lookup table built from configuration (its size is the config's)."""
    return spark.createDataFrame(list(pairs), f"{names[0]} string, {names[1]} string")


def casefold_class_join(df: DataFrame, classes: DataFrame, left_col: str,
                        value_col: str, out_col: str) -> DataFrame:
    """Left-join a class table on upper-cased text; a value listed under two names doubles rows.

    The class table comes from configuration, so broadcasting it is bounded by construction.
    """
    right = classes.select(
        F.upper(F.col(value_col)).alias("_class_value"), F.col(classes.columns[0]).alias(out_col)
    )
    return df.join(
        F.broadcast(right), F.upper(F.col(left_col)) == F.col("_class_value"), "left"
    ).drop("_class_value")


def code_text(code: Column, pairs: Sequence[tuple[str, str]]) -> Column:
    """Decode a code to its display text by exact match; unknown codes and NULL give NULL."""
    mapping = dict(pairs)
    if len(mapping) != len(pairs):
        raise ValueError("code list holds a code twice")
    if not mapping:
        return F.lit(None).cast("string")
    branches = [(code == F.lit(k), F.lit(v)) for k, v in mapping.items()]
    first_cond, first_val = branches[0]
    expr = reduce(lambda acc, b: acc.when(b[0], b[1]), branches[1:], F.when(first_cond, first_val))
    return expr.otherwise(F.lit(None).cast("string"))


def spread_left_join(df: DataFrame, right: DataFrame, key: str, right_key: str, row_id: str,
                     counted: DataFrame | None = None, frequent: int = 100, slices: int = 32) -> DataFrame:
    """Left join whose key is often NULL or often the same, without gathering those rows in one task.

    Rows with a NULL key match nothing, so they are dealt by ``row_id`` into ``slices`` parts. So are rows
    with one of the ``frequent`` most common keys, whose few right rows are copied to every part. Common keys
    are counted in ``counted`` (by default ``df``), which should be cheap to read; with ``frequent=0`` only
    NULL keys are spread.
    """
    if not frequent:
        part = F.pmod(F.xxhash64(row_id), F.lit(slices))
        left = df.withColumn("_part", F.when(F.col(key).isNull(), part).otherwise(0))
        # Always 0, but not written as a constant: with one, Spark would deal the rows by their key alone.
        only = F.pmod(F.xxhash64(right_key), F.lit(1))
        return left.join(right.withColumn("_right_part", only), (F.col(key) == F.col(right_key)) & (
            F.col("_part") == F.col("_right_part")), "left").drop("_part", "_right_part")
    left, copies = deal_common_keys(df, right, key, right_key, row_id, df if counted is None else counted, frequent, slices)
    return left.join(copies, (F.col(key) == F.col(right_key)) & (F.col("_part") == F.col("_right_part")), "left").drop(
        "_part", "_right_part")


def attach(df: DataFrame, found: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add to each row of ``df`` what ``found`` holds for its ``keys``, where a NULL equals a NULL.

    ``found`` is made from the distinct keys of ``df``, so every row has a match. Looking keys up one after the
    other in such narrow rows moves the wide rows of ``df`` only once, for this join.
    """
    renamed = found.withColumnsRenamed({k: f"_found_{k}" for k in keys})
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_found_{k}")) for k in keys])
    return df.join(renamed, same).drop(*[f"_found_{k}" for k in keys])


def key_marks(keys: DataFrame) -> DataFrame:
    """Hashes of the values in the only column of ``keys`` as a bit map of at most 8 MB, however many they are."""
    place = _mark_place(F.col(keys.columns[0]))
    return keys.where(F.col(keys.columns[0]).isNotNull()).groupBy(F.bitmap_bucket_number(place).alias("_page")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_bits"))


def _mark_place(key: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(key), 64 - MARK_BITS) + 1


def _marked(key: Column) -> Column:
    """Whether the bit of ``key`` is set in ``_bits``, the page of the bit map that it belongs to."""
    bit = F.bitmap_bit_position(_mark_place(key))
    byte = F.substring("_bits", F.shiftright(bit, 3).cast("int") + 1, F.lit(1))
    return F.getbit(F.conv(F.hex(byte), 16, 10).cast("long"), bit.bitwiseAND(F.lit(7)).cast("int")) == 1


def probably_in(df: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``key`` is in the only column of ``keys``, and a few others.

    An inner or left join that looks up ``keys`` finds the same in these rows as in all of ``df``, but only
    these have to be moved for it. Many keys crowd the bit map, which then lets more of the others through.
    """
    same_page = F.bitmap_bucket_number(_mark_place(F.col(key))) == F.col("_page")
    return df.join(F.broadcast(key_marks(keys)), same_page & _marked(F.col(key)), "left_semi")


def rare_left_join(df: DataFrame, right: DataFrame, on: Column, key: str, right_key: str) -> DataFrame:
    """Left join ``on`` a condition that includes ``key = right_key``, where few rows of ``df`` have a match.

    Only rows that may have one are moved. ``df`` is read twice, so it should be a written table.
    """
    same_page = F.bitmap_bucket_number(_mark_place(F.col(key))) == F.col("_page")
    marks = F.broadcast(key_marks(right.select(right_key)))
    tested = df.join(marks, same_page, "left").withColumn("_may_match", F.coalesce(_marked(F.col(key)), F.lit(False)))
    tested = tested.drop("_page", "_bits")
    alone = tested.where(~F.col("_may_match"))
    return tested.where("_may_match").join(right, on, "left").unionByName(alone, allowMissingColumns=True).drop("_may_match")


def asof_join(left: DataFrame, right: DataFrame, key: str, right_key: str, at: str, right_at: str,
              newest: Sequence[str], row_id: str, counted: DataFrame | None = None, frequent: int = 100,
              slices: int = 32) -> DataFrame:
    """Each row of ``left`` with the last row of ``right`` of the same key up to its time, inclusive.

    Both tables are merged in time order per key and the last right row is carried forward, so the work
    grows with their rows, not with the pairs that a join by key would make. Right rows of the same
    time are ordered by the columns ``newest``, greatest last. Rows of ``left`` without a match, and rows of
    either table with a NULL key or time, are left out. Returns the columns of both tables.

    Left rows of the ``frequent`` most common keys of ``counted`` are dealt by ``row_id`` into ``slices``
    parts, each with its own copy of the key's right rows.
    """
    left = left.where(F.col(key).isNotNull() & F.col(at).isNotNull())
    right = right.where(F.col(right_key).isNotNull() & F.col(right_at).isNotNull())
    rows, copies = deal_common_keys(
        left, right, key, right_key, row_id, left if counted is None else counted, frequent, slices)
    order = [right_at, *newest]
    packed = F.struct(*order, *[c for c in right.columns if c not in order])
    merged = rows.select(
        F.col(key).alias("_key"), "_part", F.col(at).alias("_at"), F.struct(*left.columns).alias("_left"),
    ).unionByName(copies.select(
        F.col(right_key).alias("_key"), F.col("_right_part").alias("_part"), F.col(right_at).alias("_at"),
        packed.alias("_right")), allowMissingColumns=True)
    # The frame ends with the last row of the same time, so right rows of that time count.
    so_far = Window.partitionBy("_key", "_part").orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return merged.withColumn("_right", F.max("_right").over(so_far)).where(
        F.col("_left").isNotNull() & F.col("_right").isNotNull()).select(
        *[F.col(f"_left.{c}") for c in left.columns], *[F.col(f"_right.{c}") for c in right.columns])


def deal_common_keys(left: DataFrame, right: DataFrame, key: str, right_key: str, row_id: str, counted: DataFrame,
                     frequent: int, slices: int) -> tuple[DataFrame, DataFrame]:
    """Both tables with a part number (``_part``, ``_right_part``) by which they meet besides their key.

    Left rows with a NULL key or one of the ``frequent`` most common keys of ``counted`` are dealt by
    ``row_id`` into ``slices`` parts; right rows of those common keys are copied to every part. All others
    are in part 0.
    """
    part = F.pmod(F.xxhash64(row_id), F.lit(slices))
    common = F.broadcast(  # at most `frequent` rows
        counted.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_common")).count()
        .orderBy(F.desc("count"), "_common").limit(frequent).select("_common"))
    dealt = left.join(common, F.col(key) == F.col("_common"), "left").withColumn(
        "_part", F.when(F.col(key).isNull() | F.col("_common").isNotNull(), part).otherwise(0)).drop("_common")
    parts = F.when(F.col("_common").isNotNull(), F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long")))
    copies = right.join(common, F.col(right_key) == F.col("_common"), "left").withColumn(
        "_right_part", F.explode(F.coalesce(parts, F.array(F.lit(0).cast("long"))))).drop("_common")
    return dealt, copies


def resolve_account_key(df: DataFrame, services: DataFrame, service_col: str,
                        out_col: str = "account_key") -> DataFrame:
    """Add the key that finds a service's billing account: grandparent, else parent, else itself.

    Two left self-joins of the live hierarchy: ``si`` is the live node of ``service_col`` and
    ``psi`` the live node its parent pointer names. The text ``'NULL'`` is an ordinary value
    here, so a root whose pointer holds it resolves to ``'NULL'``. Roots without a pointer are many; they are
    spread over tasks by ``service_col``.
    """
    live = live_rows(services).select("id", "parentserviceinstanceid")
    si = live.select(F.col("id").alias("_si_id"), F.col("parentserviceinstanceid").alias("_si_parent"))
    psi = live.select(F.col("id").alias("_psi_id"), F.col("parentserviceinstanceid").alias("_psi_parent"))
    parents = df.join(si, F.col(service_col) == F.col("_si_id"), "left")
    return (
        spread_left_join(parents, psi, "_si_parent", "_psi_id", service_col, frequent=0)
        .withColumn(out_col, F.coalesce("_psi_parent", "_si_parent", service_col))
        .drop("_si_id", "_si_parent", "_psi_id", "_psi_parent")
    )
