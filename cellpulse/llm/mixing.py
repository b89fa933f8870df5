"""Mixing documents to target shares of tokens by iterative proportional fitting.

Token counts per source, language and topic are raked: each margin in turn is
scaled to its target shares until all three hold.  This gives every document
a weight: the copies expected of it in a sample of the wanted size.
A hash of its id rounds the weight up or down, so a rerun draws the same sample.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellpulse.llm.tables import keep

MARGINS = ("source", "lang", "topic")
TEMPER = 0.9  # default targets are shares to this power: small categories gain
LOCAL_CELLS = 100_000  # combinations weighted in the driver; more are weighted by Spark jobs
ROUNDS = 200
SETTLED = 1e-9
NONE = "(none)"


def text_form(text: Column) -> Column:
    """A coarse topic from a text's form: prose, listing, symbols or empty."""
    size = F.length(text)
    letters = F.length(F.translate(text, "|*#&%$!{}<>=/\\_[]0123456789", ""))
    return (
        F.when(text.isNull() | (size == 0), "empty")
        .when(letters < 0.9 * size, "symbols")
        .when(size - F.length(F.translate(text, "\n", "")) > size / 80, "listing")
        .otherwise("prose")
    )


def _listed(cells: DataFrame, margin: str, shares: Mapping[str, float]) -> dict[str, float]:
    """The wanted shares of categories that have tokens, scaled to a sum of 1."""
    if not shares:
        return {}
    wanted = cells.sparkSession.createDataFrame([(k, float(v)) for k, v in shares.items() if v > 0], f"{margin} string, share double")
    found = cells.where("n > 0").select(margin).distinct().join(wanted, margin).collect()
    total = sum(r.share for r in found)
    return {r[margin]: r.share / total for r in found}


def rake(categories: list[np.ndarray], tokens: np.ndarray, goals: list[dict[str, float]]) -> np.ndarray:
    """A weight per combination, so that weighted tokens meet the shares of all margins.

    ``categories`` has the combinations' names in each margin.  A margin without
    goal gets tempered shares; categories that a goal leaves out get weight 0.
    If no weights can meet all shares, the last margin's hold exactly and the
    others as nearly as the rounds bring them.
    """
    total, margins = tokens.sum(), []
    for names, goal in zip(categories, goals):
        name, code = np.unique(names, return_inverse=True)
        have = np.bincount(code, tokens, minlength=len(name))
        raised = np.where(have > 0, have, np.nan) ** TEMPER
        share = np.array([goal.get(k, 0.0) for k in name]) if goal else raised / np.nansum(raised)
        margins.append((code, share))
    weight = np.ones(len(tokens))
    for _ in range(ROUNDS):
        before = weight
        for code, share in margins:
            now = np.bincount(code, tokens * weight, minlength=len(share))
            step = np.where(now > 0, share * total / np.where(now > 0, now, 1), 1.0)
            weight = weight * np.where(share == 0, 0.0, step)[code]
        if np.all(np.abs(weight - before) <= SETTLED * (1 + before)):
            break
    return weight


def rake_spread(cells: DataFrame, goals: list[dict[str, float]]) -> DataFrame:
    """What ``rake`` does, for more combinations than one machine should hold."""
    spark, shares = cells.sparkSession, []
    total = float(cells.agg(F.sum("n")).first()[0])
    for margin, goal in zip(MARGINS, goals):
        have = cells.groupBy(margin).agg(F.sum("n").alias("have"))
        if goal:
            wanted = spark.createDataFrame(list(goal.items()), f"{margin} string, share double")
            share = have.join(wanted, margin, "left").select(margin, F.coalesce("share", F.lit(0.0)).alias("share"))
        else:
            raised = have.select(margin, F.when(F.col("have") > 0, F.pow("have", F.lit(TEMPER))).alias("raised"))
            share = raised.select(margin, (F.col("raised") / (raised.agg(F.sum("raised")).first()[0] or 1.0)).alias("share"))
        shares.append(keep(share, "mix-shares"))
    now, share = F.col("now"), F.col("share")
    step = F.when(share == 0, 0.0).when(now > 0, share * total / now).otherwise(1.0)
    cells = cells.select(*MARGINS, "n", F.lit(1.0).alias("before"), F.lit(1.0).alias("weight"))
    for _ in range(ROUNDS):
        cells = cells.withColumn("before", F.col("weight"))
        for margin, wanted in zip(MARGINS, shares):
            sums = cells.groupBy(margin).agg(F.sum(F.col("n") * F.col("weight")).alias("now")).join(wanted, margin)
            moved = cells.join(sums, margin).withColumn("weight", F.col("weight") * step)
            cells = keep(moved.select(*MARGINS, "n", "before", "weight"), "mix-cells")
        if cells.where(F.abs(F.col("weight") - F.col("before")) > SETTLED * (1 + F.col("before"))).isEmpty():
            break
    return cells.select(*MARGINS, "n", "weight")


def _weights(cells: DataFrame, goals: list[dict[str, float]], wanted_tokens: float | None) -> DataFrame:
    """``cells`` with a weight each, scaled to the wanted number of tokens."""
    few = sorted(tuple(r) for r in cells.limit(LOCAL_CELLS + 1).collect())
    if len(few) > LOCAL_CELLS:
        spread = rake_spread(keep(cells, "mix-cells"), goals)
        have, drawn = spread.agg(F.sum("n"), F.sum(F.col("n") * F.col("weight"))).first()
        scale = (have if wanted_tokens is None else wanted_tokens) / drawn if drawn else 1.0
        return spread.select(*MARGINS, (F.col("weight") * scale).alias("weight"))
    tokens = np.array([r[3] for r in few], float)
    weight = rake([np.array([r[i] for r in few], object) for i in range(3)], tokens, goals)
    drawn = (tokens * weight).sum()
    weight *= (tokens.sum() if wanted_tokens is None else wanted_tokens) / drawn if drawn else 1.0
    rows = [(*r[:3], w) for r, w in zip(few, weight.tolist())]
    return F.broadcast(cells.sparkSession.createDataFrame(rows, "source string, lang string, topic string, weight double"))


def mix_documents(
    documents: DataFrame,
    targets: Mapping[str, Mapping[str, float]] | None = None,
    topic: Column | None = None,
    seed: int = 7,
    tokens: float | None = None,
) -> DataFrame:
    """Every document with its weight and how many copies of it were drawn.

    Returns ``(doc_id, source, lang, topic, n_tokens, weight, copies)``.
    ``targets`` maps a margin to shares by category; a margin without targets
    gets tempered shares.  Every category has a target of its own,
    however many there are.  The sample holds
    ``tokens`` tokens in expectation, by default as many as the documents; a
    document of weight 2.3 is drawn two or three times, so a rare combination
    that is much wanted takes nothing from the others.  Tokens are words between white space; a NULL or empty text has
    none and does not move the mix.  A NULL category is "(none)".  Repeated
    rows share their fate; other columns are ignored; an empty table gives none.
    """
    targets = targets or {}
    text = F.col("text")
    rows = documents.select(
        "doc_id",
        F.coalesce("source", F.lit(NONE)).alias("source"),
        F.coalesce("lang", F.lit(NONE)).alias("lang"),
        (text_form(text) if topic is None else F.coalesce(topic, F.lit(NONE))).alias("topic"),
        F.coalesce(F.size(F.filter(F.split(text, r"\s+"), lambda w: w != "")), F.lit(0)).cast("long").alias("n_tokens"),
    )
    cells = rows.groupBy(*MARGINS).agg(F.sum("n_tokens").alias("n")).persist()
    weights = _weights(cells, [_listed(cells, m, targets.get(m) or {}) for m in MARGINS], tokens)
    cells.unpersist()
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 53)) / float(1 << 53)
    whole = F.floor("weight")
    return rows.join(weights, list(MARGINS)).select(
        "doc_id", *MARGINS, "n_tokens", "weight", (whole + (draw < F.col("weight") - whole).cast("long")).alias("copies")
    )
