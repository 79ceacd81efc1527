"""Context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) over bytes, using DataFrames.

Each byte is decomposed into eight binary decisions, each with a context tree of preceding bytes.
Every node computes a Krichevsky-Trofimov (KT) estimate from its counts and is weighted against its
children by training likelihood. A prediction mixes the estimates at all depths on its path.

An n-gram is packed into an integer, with the predicted byte lowest and the context bytes above it.
Node IDs use the same layout, but the low byte holds a leading 1 followed by the bits decided so
far. Each tree level is a DataFrame and a node has at most 256 children, so neither the model nor a
group needs to fit on one machine.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinweave.sources.scratch import materialize

MAX_DEPTH = 6


def compute_ngram_log_probs(ngrams: DataFrame, depth: int) -> DataFrame:
    """Compute `log_p`, the log10 probability of each `gram`'s last byte given `depth` prior bytes.

    `ngrams` has one row per n-gram. Its training count `n_train` is 0 if it is only being scored.
    """
    decisions = ngrams.selectExpr(
        "gram", "n_train", "explode(sequence(0, 7)) AS place"
    ).selectExpr(
        "gram",
        "n_train",
        "gram & -256 | shiftright(gram & 255 | 256, place + 1) AS node",
        "getbit(gram, place) AS bit",
    )
    leaves = decisions.groupBy("node").agg(
        F.expr("sum(n_train * (1 - bit)) AS zeros"),
        F.expr("sum(n_train * bit) AS ones"),
    )
    levels = [
        materialize(leaves).withColumns({"log_weighted": _log_kt(), "stop": F.lit(1.0)})
    ]
    for parent_depth in reversed(range(depth)):
        levels.insert(0, materialize(_aggregate_to_parents(levels[0], parent_depth)))

    mixture = _update_mixture(
        levels[0].selectExpr("*", "0D AS p_zero", "0D AS p_one", "1D AS unspent")
    )
    for parent_depth, level in enumerate(levels[1:]):
        children = level.withColumn("parent", _ancestor(parent_depth))
        mixture = _update_mixture(
            children.join(mixture.withColumnRenamed("node", "parent"), "parent")
        )
    log_p = F.expr("sum(log10(if(bit = 1, p_one, p_zero))) AS log_p")
    return decisions.join(mixture, "node").groupBy("gram").agg(log_p)


def _ancestor(depth: int) -> Column:
    return F.col("node").bitwiseAND(256 ** (depth + 1) - 1)


def _aggregate_to_parents(children: DataFrame, depth: int) -> DataFrame:
    """Aggregate child nodes into their parents at `depth`.

    A node's weighted probability is the mean of its KT estimate and the product of its children's
    weighted probabilities. `stop` is the KT estimate's share: the posterior of stopping here.
    """
    parents = children.groupBy(_ancestor(depth).alias("node")).agg(
        F.sum("zeros").alias("zeros"),
        F.sum("ones").alias("ones"),
        F.sum("log_weighted").alias("deeper"),
    )
    return parents.withColumn("own", _log_kt()).selectExpr(
        "node",
        "zeros",
        "ones",
        "greatest(own, deeper) + log1p(exp(-abs(own - deeper))) - ln(2) AS log_weighted",
        "1 / (1 + exp(deeper - own)) AS stop",
    )


def _update_mixture(nodes: DataFrame) -> DataFrame:
    """Add each node's estimate to its ancestors' mixture, scaled by the remaining weight."""
    return nodes.selectExpr(
        "node",
        "p_zero + unspent * stop * (zeros + 0.5D) / (zeros + ones + 1) AS p_zero",
        "p_one + unspent * stop * (ones + 0.5D) / (zeros + ones + 1) AS p_one",
        "unspent * (1 - stop) AS unspent",
    )


def _log_kt() -> Column:
    """Return the natural log of the KT probability of a node's zero and one counts."""
    zeros, ones = F.col("zeros"), F.col("ones")
    numerator = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5)
    return numerator - _log_gamma(zeros + ones + 1.0) - math.log(math.pi)


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma with Stirling's series, evaluated at x + 8 for ten-decimal accuracy."""
    shift = 8
    z = x + shift
    series = (1 / 12 - (1 / 360 - 1 / (1260 * z * z)) / (z * z)) / z
    rising_factorial = math.prod(x + i for i in range(shift))
    return (
        (z - 0.5) * F.log(z)
        - z
        + math.log(2 * math.pi) / 2
        + series
        - F.log(rising_factorial)
    )
