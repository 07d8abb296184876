"""Reproducible sampling and splitting that does not depend on partitioning.

Every random draw is a pure function of the seed and of the row's content,
through a 64-bit xxHash turned into a uniform number in ``[0, 1)``. The same
seed and data therefore give the same sample whatever the partitioning, and a
task re-run after an executor loss redraws exactly the same values.

Identical rows must still be drawn independently. Rows are first grouped by
their full content (a partial aggregate that collapses copies inside each task,
so a value repeated across a third of the table costs one row per task); each
distinct row then carries its copy count ``c``. Copies are handled in chunks of
a bounded size, and a chunk's outcome is drawn from the exact distribution of
the sum of its copies' independent draws: Poisson for sampling with
replacement, binomial for keeping each row with a probability. A hot group thus
becomes many small chunk rows spread over tasks, never one huge array.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COPIES = "_copies"
TWO_53 = 2**53
FANOUT = 4096


def uniform(seed: int, *cols: Column) -> Column:
    """A uniform number in ``[0, 1)`` determined by the seed and the given values.

    The hash skips nulls, so it also gets a flag for each column.
    """
    return F.pmod(F.xxhash64(F.lit(int(seed)), *cols, *(c.isNull() for c in cols)), F.lit(TWO_53)) / F.lit(float(TWO_53))


def content_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[Column]:
    return [F.col(f"`{c}`") for c in df.columns if c not in exclude]


def with_copy_counts(df: DataFrame) -> DataFrame:
    """Distinct rows with the number of times each occurs, as ``_copies``."""
    return df.groupBy(*df.columns).agg(F.count("*").alias(COPIES))


def replicate(df: DataFrame, count: Column, index_name: str) -> DataFrame:
    """One row per ``index`` in ``[0, count)`` for every input row.

    Rows with a count up to 4096 expand in place. Larger counts expand in two
    generator levels with a shuffle of the (few) block rows between them, so a
    row with a huge count is spread over many tasks instead of one.
    """
    counted = df.withColumn("_rep_count", count).where(F.col("_rep_count") > 0)
    small = counted.where(F.col("_rep_count") <= FANOUT).withColumn("_rep_block", F.lit(0).cast("bigint"))
    large = counted.where(F.col("_rep_count") > FANOUT).withColumn(
        "_rep_block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.ceil(F.col("_rep_count") / FANOUT) - 1))
    )
    if not df.isStreaming:
        large = large.repartition(F.xxhash64(*[F.col(f"`{c}`") for c in large.columns]))
    blocks = small.unionByName(large)
    within = F.least(F.lit(FANOUT).cast("bigint"), F.col("_rep_count") - F.col("_rep_block") * FANOUT)
    out = blocks.withColumn("_rep_j", F.explode(F.sequence(F.lit(0).cast("bigint"), within - 1)))
    return out.withColumn(index_name, F.col("_rep_block") * FANOUT + F.col("_rep_j")).drop(
        "_rep_count", "_rep_block", "_rep_j"
    )


def poisson_draw(u: Column, lam: Column) -> Column:
    """Inverse-CDF Poisson draw; the search stops ten standard deviations above the mean."""
    max_k = F.ceil(lam + F.lit(10.0) * F.sqrt(lam) + F.lit(10.0)).cast("int")
    start = F.struct(
        F.lit(0).alias("k"), F.exp(-lam).alias("p"), F.exp(-lam).alias("c")
    )

    def step(acc, j):
        p_next = acc["p"] * lam / j
        return F.when(
            acc["c"] < u,
            F.struct(j.alias("k"), p_next.alias("p"), (acc["c"] + p_next).alias("c")),
        ).otherwise(acc)

    return F.aggregate(F.sequence(F.lit(1), max_k), start, step, lambda acc: acc["k"])


def binomial_draw(u: Column, n: Column, p: float) -> Column:
    """Inverse-CDF binomial draw of ``n`` trials (``n`` up to a few hundred)."""
    if p <= 0.0:
        return F.lit(0).cast("bigint")
    if p >= 1.0:
        return n.cast("bigint")
    ratio = p / (1.0 - p)
    p0 = F.pow(F.lit(1.0 - p), n.cast("double"))
    start = F.struct(F.lit(0).cast("bigint").alias("k"), p0.alias("p"), p0.alias("c"))

    def step(acc, j):
        p_next = acc["p"] * (n - j + 1) / j * ratio
        return F.when(
            acc["c"] < u,
            F.struct(j.cast("bigint").alias("k"), p_next.alias("p"), (acc["c"] + p_next).alias("c")),
        ).otherwise(acc)

    return F.when(n <= 0, F.lit(0).cast("bigint")).otherwise(
        F.aggregate(F.sequence(F.lit(1).cast("bigint"), n.cast("bigint")), start, step, lambda acc: acc["k"])
    )


def _chunks(df: DataFrame, size: int) -> DataFrame:
    """Distinct rows split into chunks of at most ``size`` copies: ``_chunk`` and ``_n``."""
    counted = with_copy_counts(df)
    chunked = replicate(counted, F.ceil(F.col(COPIES) / size), "_chunk")
    n = F.least(F.lit(size).cast("bigint"), F.col(COPIES) - F.col("_chunk") * size)
    return chunked.withColumn("_n", n).drop(COPIES)


def _emit(df: DataFrame, times: Column, columns: Sequence[str]) -> DataFrame:
    """Each row ``times`` times (``times`` is small), keeping ``columns``."""
    kept = df.withColumn("_times", times).where(F.col("_times") > 0)
    repeated = kept.withColumn("_r", F.explode(F.array_repeat(F.lit(0), F.col("_times").cast("int"))))
    return repeated.select(*[F.col(f"`{c}`") for c in columns])


def sample_fraction(df: DataFrame, fraction: float, seed: int, replace: bool = True) -> DataFrame:
    """Sample of about ``fraction`` of the rows.

    With replacement each row appears Poisson(``fraction``) times; without,
    each row is kept with probability ``fraction``.
    """
    columns = df.columns
    if replace:
        size = max(1, int(50 / fraction)) if fraction > 0 else 1
        chunks = _chunks(df, size)
        u = uniform(seed, *content_columns(chunks, ["_n"]))
        times = poisson_draw(u, F.col("_n") * F.lit(float(fraction)))
    else:
        chunks = _chunks(df, 64)
        u = uniform(seed, *content_columns(chunks, ["_n"]))
        times = binomial_draw(u, F.col("_n"), fraction)
    return _emit(chunks, times, columns)


def sample_stratified(
    df: DataFrame, stratum: Column, fractions: Mapping[str, float], seed: int, stratum_name: str = "stratum"
) -> DataFrame:
    """Keep each row with its stratum's probability (without replacement)."""
    tagged = df.withColumn(stratum_name, stratum)
    columns = tagged.columns
    chunks = _chunks(tagged, 64)
    u = uniform(seed, *content_columns(chunks, ["_n"]))
    branches = None
    for name, fraction in fractions.items():
        draw = binomial_draw(u, F.col("_n"), float(fraction))
        cond = F.col(stratum_name) == F.lit(name)
        branches = F.when(cond, draw) if branches is None else branches.when(cond, draw)
    times = branches.otherwise(F.lit(0)) if branches is not None else F.lit(0)
    return _emit(chunks, times, columns)


def sample_exact(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, each row equally likely.

    Every copy of a row gets an independent uniform key and the ``n`` smallest
    keys win, planned as a per-partition top-n plus one merge. A group with
    more than ``n`` copies only needs its ``n`` smallest keys, which are drawn
    directly as uniform order statistics, so no group expands past ``n`` rows.
    """
    columns = df.columns
    counted = with_copy_counts(df)
    base = content_columns(counted, [COPIES])
    m = F.least(F.col(COPIES), F.lit(int(n)).cast("bigint"))
    c = F.col(COPIES).cast("double")

    def order_stat(acc, j):
        # Next smallest of the c uniforms given the previous one.
        u = uniform(seed, *base, j)
        remaining = c - (j.cast("double") - 1.0)
        prev = F.coalesce(F.try_element_at(acc, F.lit(-1)), F.lit(0.0))
        nxt = prev + (F.lit(1.0) - prev) * (F.lit(1.0) - F.pow(F.lit(1.0) - u, F.lit(1.0) / remaining))
        return F.concat(acc, F.array(nxt))

    keys = F.when(
        F.col(COPIES) <= F.lit(int(n)),
        F.transform(F.sequence(F.lit(1).cast("bigint"), m), lambda j: uniform(seed, *base, j)),
    ).otherwise(
        F.aggregate(F.sequence(F.lit(1).cast("bigint"), m), F.array().cast("array<double>"), order_stat)
    )
    exploded = counted.select(*base, F.explode(keys).alias("_key"))
    return exploded.orderBy("_key").limit(int(n)).select(*[F.col(f"`{x}`") for x in columns])


def split_by_weights(
    df: DataFrame, weights: Mapping[str, float], seed: int, split_name: str = "split"
) -> DataFrame:
    """Assign every row to exactly one named side with the given probabilities.

    Per chunk of copies the number going to each side is a sequence of
    conditional binomial draws, so sides are exact multinomial counts and the
    union of the sides is the input.
    """
    columns = df.columns
    total = float(sum(weights.values()))
    names = list(weights)
    chunks = _chunks(df, 64)
    base = content_columns(chunks, ["_n"])
    remaining = F.col("_n")
    left_prob = 1.0
    parts = []
    for i, name in enumerate(names):
        share = weights[name] / total
        if i == len(names) - 1:
            k = remaining
        else:
            p = share / left_prob if left_prob > 0 else 0.0
            k = binomial_draw(uniform(seed + i, *base), remaining, min(max(p, 0.0), 1.0))
        col_name = f"_k{i}"
        chunks = chunks.withColumn(col_name, k)
        parts.append((name, F.col(col_name)))
        remaining = remaining - F.col(col_name)
        left_prob -= share
    labels = F.flatten(
        F.array(*[F.array_repeat(F.lit(name), cnt.cast("int")) for name, cnt in parts])
    )
    exploded = chunks.withColumn(split_name, F.explode(labels))
    return exploded.select(F.col(split_name), *[F.col(f"`{c}`") for c in columns])


def train_test(df: DataFrame, train: float, seed: int) -> tuple[DataFrame, DataFrame]:
    """Disjoint training and test sets with ``train`` the training share."""
    split = split_by_weights(df, {"train": train, "test": 1.0 - train}, seed)
    return (
        split.where(F.col("split") == "train").drop("split"),
        split.where(F.col("split") == "test").drop("split"),
    )


def key_shares(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Rows and share per key in the table and in a Bernoulli(``fraction``) sample of it.

    Sample counts are summed from per-chunk binomial draws, so the sample is
    never materialised; both totals are single numbers.
    """
    chunks = _chunks(df, 64)
    u = uniform(seed, *content_columns(chunks, ["_n"]))
    drawn = chunks.select(F.col(f"`{key}`").alias(key), F.col("_n"), binomial_draw(u, F.col("_n"), fraction).alias("_k"))
    per_key = drawn.groupBy(key).agg(F.sum("_n").alias("n"), F.sum("_k").alias("sample_n")).persist()
    totals = per_key.agg(F.sum("n").alias("t"), F.sum("sample_n").alias("s")).first()
    total = int(totals["t"] or 0)
    sample_total = int(totals["s"] or 0)
    return per_key.select(
        key,
        F.col("n").cast("bigint").alias("n"),
        (F.col("n") / F.lit(float(total)) if total else F.lit(0.0)).alias("share"),
        F.col("sample_n").cast("bigint").alias("sample_n"),
        (F.col("sample_n") / F.lit(float(sample_total)) if sample_total else F.lit(0.0)).alias("sample_share"),
    )

