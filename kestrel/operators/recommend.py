"""Recommendations from a factorisation of ratings, and measures of a recommended list."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Users, and items, whose factors one task compares.
BLOCK = 50_000
#: Scores that a task holds at once.
SCORES = 4_000_000
#: Items whose highest score tells whether any of them can be among the best.
GROUP = 32
#: Pairs of products that one task counts, about.
PAIRS = 1_000_000


def _blocked(rows: DataFrame, number: str, own: str, other: str, others: int) -> DataFrame:
    """Rows with the block of their number, once for every block of the other side."""
    every = F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other)
    return rows.withColumn(own, F.floor(F.col(number) / BLOCK).cast("int")).select("*", every)


def top_items(user_factors: DataFrame, item_factors: DataFrame, rated: DataFrame, k: int) -> DataFrame:
    """The ``k`` items with the highest score for each user, of those the user has not rated.

    ``user_factors`` has ``(user, features)``, ``item_factors`` ``(item, features)`` and
    ``rated`` ``(user, item)``; numbers run from 1. The score is the product of the two
    feature vectors in single precision, summed in their order, as the model does
    when it predicts. Equal scores go to the smaller item. Returns
    ``(user, item, score, rank)``.

    Users and items are split into blocks and each pair of blocks is one task, which
    keeps its ``k`` best items per user. Scores are never stored, so memory is the size
    of two blocks however many users and items there are.
    """

    def largest(frame: DataFrame, number: str) -> int:
        return 1 + (frame.agg(F.max(number)).first()[0] or 0) // BLOCK

    user_blocks, item_blocks = largest(user_factors, "user"), largest(item_factors, "item")
    item_block = F.floor(F.col("item") / BLOCK).cast("int").alias("item_block")
    seen = rated.select("user", "item", item_block).groupBy("user", "item_block").agg(F.collect_list("item").alias("seen"))
    users = _blocked(user_factors, "user", "user_block", "item_block", item_blocks).join(seen, ["user", "item_block"], "left")
    items = _blocked(item_factors, "item", "item_block", "user_block", user_blocks)

    def best(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if left.num_rows and right.num_rows:
            right = right.sort_by("item")
            item = right["item"].to_numpy()
            item_side = _matrix(right["features"])
            longest = _lengths(item_side).max()
            step = max(1, SCORES // len(item))
            for start in range(0, left.num_rows, step):
                part = left.slice(start, step)
                user_side = _matrix(part["features"])
                lists = part["seen"].combine_chunks()
                lengths = np.asarray(lists.value_lengths().fill_null(0))
                seen_places = np.repeat(np.arange(part.num_rows), lengths), np.searchsorted(item, np.asarray(lists.flatten()))
                row, column, score = _top_places(user_side, item_side, longest, seen_places, k)
                found.append((part["user"].to_numpy()[row], item[column], score))
        user, item, score = (np.concatenate(c) for c in zip(*found, strict=True)) if found else (np.zeros(0),) * 3
        return pa.table({"user": user.astype(np.int32), "item": item.astype(np.int32), "score": score.astype(np.float64)})

    blocks = ["user_block", "item_block"]
    found = users.groupBy(*blocks).cogroup(items.groupBy(*blocks)).applyInArrow(best, "user int, item int, score double")
    rank = F.row_number().over(Window.partitionBy("user").orderBy(F.desc("score"), "item")).alias("rank")
    return found.select("user", "item", "score", rank).where(F.col("rank") <= k)


def _matrix(features: pa.ChunkedArray) -> np.ndarray:
    return np.asarray(features.combine_chunks().flatten(), np.float32).reshape(len(features), -1)


def _top_places(
    users: np.ndarray, items: np.ndarray, longest: float, seen: tuple[np.ndarray, np.ndarray], k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and score of the k best items of each user, without the places ``seen``; ties go to the smaller column.

    One matrix product finds the items that can be among the best, and only these are
    scored in the order of their features. The two sums differ in rounding only, by less
    than ``margin``; ``longest`` is the largest length of an item's features.
    """
    rough = users @ items.T
    rough[seen] = -np.inf
    # Groups are every so-manieth item; the items left over are always looked at.
    size = max(1, min(GROUP, len(items) // (4 * k)))
    groups = len(items) // size
    highest = rough[:, : size * groups].reshape(len(users), size, groups).max(axis=1)
    least = np.full(len(users), -np.inf)
    if groups > k:
        # The k-th highest of the groups' maxima is at most the k-th highest score.
        margin = 4 * (users.shape[1] + 1) * np.finfo(np.float32).eps * longest * _lengths(users)
        least = np.partition(highest, -k, axis=1)[:, -k] - margin
    row, group = np.nonzero(highest >= least[:, None])
    left = np.arange(size * groups, len(items))
    column = np.concatenate([(group[:, None] + groups * np.arange(size)).ravel(), np.tile(left, len(users))])
    row = np.concatenate([np.repeat(row, size), np.repeat(np.arange(len(users)), len(left))])
    near = rough[row, column]
    near = np.isfinite(near) & (near >= least[row])
    row, column = row[near], column[near]
    scores = np.zeros(len(row), np.float32)
    for x, y in zip(users.T, items.T, strict=True):
        scores += x[row] * y[column]
    order = np.lexsort((column, -scores, row))
    row, column, scores = row[order], column[order], scores[order]
    best = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[best], column[best], scores[best]


def _lengths(features: np.ndarray) -> np.ndarray:
    return np.linalg.norm(features.astype(np.float64), axis=1)


def ranking_measures(liked: DataFrame, listed: DataFrame, length: int) -> DataFrame:
    """How well one recommended list meets what each user liked, averaged over users, in one row.

    ``liked`` has ``(user_id, product_id)``, repeats counting once; ``listed`` has at most
    ``length`` products with their ``place`` from 1, and is the same for all users. Returns
    the number of users, precision at 1, 3 and 5, mean average precision, and the
    discounted gain relative to the best possible list. Without users all are 0.
    """
    hits = [F.coalesce(F.max(F.col("place") == i), F.lit(False)).cast("double").alias(f"hit_{i}") for i in range(1, length + 1)]
    # The list has `length` rows at most.
    per_user = (
        liked.select("user_id", "product_id").distinct().join(F.broadcast(listed.select("product_id", "place")), "product_id", "left")
        .groupBy("user_id").agg(F.count("*").alias("size"), *hits)
    )
    so_far, precision_sum, gain, best = F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(0.0)
    precision = {}
    for i in range(1, length + 1):
        hit, discount = F.col(f"hit_{i}"), F.log2(F.lit(i + 1.0))
        so_far = so_far + hit
        precision[i] = so_far / i
        precision_sum = precision_sum + hit * so_far / i
        gain = gain + hit / discount
        best = best + F.when(F.col("size") >= i, 1 / discount).otherwise(0.0)
    measures = {f"precision_{i}": precision[i] for i in (1, 3, 5)} | {"map": precision_sum / F.col("size"), "ndcg": gain / best}
    averages = [F.coalesce(F.avg(value), F.lit(0.0)).alias(name) for name, value in measures.items()]
    return per_user.agg(F.count("*").alias("users"), *averages)


def also_liked(likes: DataFrame, k: int) -> DataFrame:
    """For every product the ``k`` others that most of the same users like, from ``(user_id, product_id)``.

    Returns ``(product_id, rank, other_id, common, share)``, where ``share`` is the part of the
    product's users who like the other one too. Equal numbers go to the smaller id, and
    products without a user in common are not listed. Each pair is counted once, in the
    order of its ids. The number of tasks follows the number of pairs, and the pairs of a
    very busy user are split over tasks, so the memory of a task stays the same.
    """
    liked = likes.select("user_id", "product_id").distinct()
    busy = liked.groupBy("user_id").agg(F.count("*").alias("size")).where("user_id is not null")
    tasks = 1 + int(busy.agg(F.sum(F.col("size") * F.col("size"))).first()[0] or 0) // (2 * PAIRS)
    # A busy user's products are dealt to slices, and each slice meets all products of the user.
    slices = F.ceil(F.col("size") * F.col("size") / PAIRS).cast("int")
    sliced = liked.join(busy.select("user_id", slices.alias("slices")), "user_id")
    one = sliced.select("user_id", F.pmod(F.hash("product_id"), F.col("slices")).alias("slice"), "product_id")
    other = sliced.select("user_id", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"), F.col("product_id").alias("other_id"))
    met = one.repartition(tasks, "user_id", "slice").join(other.repartition(tasks, "user_id", "slice"), ["user_id", "slice"]).where("product_id < other_id")
    pairs = met.select("product_id", "other_id").repartition(tasks, "product_id", "other_id").groupBy("product_id", "other_id").agg(F.count("*").alias("common"))
    both = F.array(F.struct("product_id", "other_id"), F.struct(F.col("other_id").alias("product_id"), F.col("product_id").alias("other_id")))
    rank = F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("common"), "other_id"))
    best = pairs.select("common", F.inline(both)).withColumn("rank", rank).where(F.col("rank") <= k)
    users = liked.groupBy("product_id").agg(F.count("*").alias("users"))
    return best.join(users, "product_id").select("product_id", "rank", "other_id", "common", (F.col("common") / F.col("users")).alias("share"))
