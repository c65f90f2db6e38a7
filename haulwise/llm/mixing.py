"""Choose documents so that their tokens meet target weights per domain, language and source.

Weights are set at any level of a tree of domains, languages and sources. The
token budget flows from the root down. A part of the tree that can't use its
share, because it has too few tokens even when repeated, leaves the rest to
its siblings; only when all of them are exhausted does it reach other parts of
the level above.

Each source then supplies its budget as whole passes over its documents (epochs)
and a prefix of one more, in an order drawn from a seed. The end of the prefix
is found from sums over slices of the order, so a source may hold any share of
all rows. All work is done by DataFrame functions, and texts stay where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulwise.llm.workspace import Workspace

LEVELS = ["domain", "lang", "source"]
DOMAINS = {"src0": "crawl"}
OTHER_DOMAIN = "curated"
# Share of the budget per node; siblings that aren't listed share the rest by their size.
# The listed languages leave a twentieth to all others, and to documents of unknown language.
TARGETS = {("crawl",): 0.25, ("curated",): 0.75, ("curated", "en"): 0.475, ("curated", "de"): 0.19,
           ("curated", "fr"): 0.19, ("curated", "es"): 0.095}
# A source's order is cut into 2 ** SLICE_BITS slices to find the end of its prefix.
SLICE_BITS = 12


def _domain() -> Column:
    column = F.lit(OTHER_DOMAIN)
    for source, domain in DOMAINS.items():
        column = F.when(F.col("source") == source, domain).otherwise(column)
    return column


def _target(path: list[str], targets: dict[tuple[str, ...], float]) -> Column:
    column = F.lit(None).cast("double")
    for node, share in targets.items():
        if len(node) == len(path):
            here = F.lit(True)
            for level, name in zip(path, node, strict=True):
                here = here & (F.col(level) == name)
            column = F.when(here, F.lit(float(share))).otherwise(column)
    return column


def _shares(nodes: DataFrame, path: list[str], targets: dict[tuple[str, ...], float]) -> DataFrame:
    """Adds `share`: each node's part of its parent's budget."""
    siblings = Window.partitionBy(*path[:-1], F.lit(0))
    nodes = nodes.withColumn("set", _target(path, targets))
    free = F.sum(F.when(F.col("set").isNull(), F.col("tokens"))).over(siblings)
    rest = F.greatest(F.lit(0.0), 1 - F.coalesce(F.sum("set").over(siblings), F.lit(0.0)))
    return nodes.withColumn("share", F.coalesce("set", rest * F.try_divide("tokens", free), F.lit(0.0))).drop("set")


def _filled(nodes: DataFrame, path: list[str]) -> DataFrame:
    """Adds `budget`: the parent's budget `given` by share, no node above its `room`, what is left over going on.

    Nodes are exhausted in the order of room by share. With all before it full,
    a node is full itself when its room is within its part of what remains.
    """
    siblings = Window.partitionBy(*path[:-1], F.lit(0))
    order = siblings.orderBy(F.coalesce(F.try_divide("room", "share"), F.lit(float("inf"))), path[-1])
    before = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    after = F.sum("share").over(order.rowsBetween(0, Window.unboundedFollowing))
    nodes = nodes.withColumn("rate", F.try_divide(F.col("given") - before, after))
    full = F.coalesce(F.col("room") <= F.col("share") * F.col("rate"), F.lit(False))
    nodes = nodes.withColumn("full", full)
    rate = F.max(F.when(~F.col("full"), F.col("rate"))).over(siblings)
    return nodes.withColumn("budget", F.when(F.col("full"), F.col("room")).otherwise(
        F.coalesce(F.col("share") * rate, F.lit(0.0)))).drop("rate", "full")


def _least_whole(nodes: DataFrame, epochs: int) -> DataFrame:
    """The least budget (`given`) that meets the domains' shares and leaves none of them short of its own tokens.

    A domain that would need more than `epochs` passes counts with so many, and
    the others get no more for it.
    """
    domains = nodes.groupBy("domain").agg(F.sum("tokens").alias("tokens"), F.first("share1").alias("share"))
    whole = domains.agg(F.max(F.try_divide("tokens", "share")).alias("whole"))
    return domains.crossJoin(F.broadcast(whole)).agg(
        F.sum(F.least(F.col("tokens") * F.lit(float(epochs)), F.col("share") * F.col("whole"))).alias("given"))


def leaf_budgets(leaves: DataFrame, targets: dict[tuple[str, ...], float], epochs: int, share: float | None,
                 work: Workspace) -> DataFrame:
    """`leaves` (LEVELS, tokens) with the token budget of each; the whole budget is `share` of all tokens.

    Without `share` it is the least that uses every domain whole.
    """
    nodes = leaves
    for depth in range(1, len(LEVELS) + 1):
        path = LEVELS[:depth]
        level = _shares(leaves.groupBy(*path).agg(F.sum("tokens").alias("tokens")), path, targets)
        nodes = nodes.join(level.select(*path, F.col("share").alias(f"share{depth}")), path)
    nodes = work.store(nodes, "leaves")
    if share is None:
        above = _least_whole(nodes, epochs)
    else:
        above = nodes.agg((F.sum("tokens") * F.lit(float(min(share, epochs)))).alias("given"))
    for depth in range(1, len(LEVELS) + 1):
        path = LEVELS[:depth]
        level = nodes.groupBy(*path).agg((F.sum("tokens") * F.lit(float(epochs))).alias("room"),
                                         F.first(f"share{depth}").alias("share"))
        level = level.join(above, path[:-1]) if depth > 1 else level.crossJoin(F.broadcast(above))
        above = work.store(_filled(level, path).select(*path, F.col("budget").alias("given")), f"level{depth}")
    return nodes.select(*LEVELS, "tokens").join(above.withColumnRenamed("given", "budget"), LEVELS)


def _prepared(docs: DataFrame, seed: int) -> DataFrame:
    """The input row in `_row`, with its leaf, tokens and place in the order of the last epoch."""
    known = [F.coalesce(F.col(c).cast("string"), F.lit("(none)")).alias(c) for c in LEVELS[1:]]
    return docs.select(F.struct("*").alias("_row"), _domain().alias("domain"), *known,
                       F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long").alias("tokens"),
                       F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 1).alias("place"))


def mix(docs: DataFrame, targets: dict[tuple[str, ...], float] = TARGETS, share: float | None = 1.0,
        epochs: int = 4, seed: int = 11) -> DataFrame:
    """The chosen rows of `docs` in `_row`, once per epoch, with LEVELS, `tokens` and `epoch` (from 1).

    `docs` has doc_id, text, lang and source. Tokens are words between white
    space. A null language or source is a node of its own, and a null text has
    no tokens. The document in which a source's budget ends is taken whole.
    `share` is the budget as a part of all tokens; with None it is the least
    that meets the domains' targets by repeating short domains, up to `epochs`
    times, instead of cutting the others.
    Documents of sources without any token are taken once.
    """
    work = Workspace(docs.sparkSession, "mixing")
    sized = work.store(_prepared(docs, seed).select(*LEVELS, "tokens", "place"), "sized")
    leaves = leaf_budgets(sized.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens")).filter("tokens > 0"), targets,
                          epochs, share, work)
    passes = F.floor(F.col("budget") / F.col("tokens") + 1e-9)
    leaves = work.store(leaves.select(*LEVELS, passes.alias("passes"),
                                      F.greatest(F.lit(0), F.round(F.col("budget") - passes * F.col("tokens"))).cast(
                                          "long").alias("rest")), "budgets")
    part = F.shiftrightunsigned("place", 63 - SLICE_BITS).alias("slice")
    slices = sized.groupBy(*LEVELS, part).agg(F.sum("tokens").alias("tokens"))
    order = Window.partitionBy(*LEVELS).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("before", F.coalesce(F.sum("tokens").over(order), F.lit(0))).join(leaves, LEVELS)
    last = work.store(slices.filter("before < rest and before + tokens >= rest").select(
        *LEVELS, "slice", "before", "rest"), "last-slices")
    inside = sized.withColumn("slice", part).join(last, [*LEVELS, "slice"])
    order = Window.partitionBy(*LEVELS).orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    ends = inside.withColumn("before", F.col("before") + F.coalesce(F.sum("tokens").over(order), F.lit(0))).filter(
        "before < rest").groupBy(*LEVELS).agg(F.max("place").alias("end"))
    rule = work.store(leaves.join(ends, LEVELS, "left").select(*LEVELS, "passes", "end"), "rule")
    rows = _prepared(docs, seed).join(rule, LEVELS, "left")
    times = F.coalesce("passes", F.lit(1)) + F.coalesce(F.col("place") <= F.col("end"), F.lit(False)).cast("long")
    return rows.withColumn("times", times).filter("times > 0").select(
        "_row", *LEVELS, "tokens", F.explode(F.sequence(F.lit(1).cast("long"), "times")).alias("epoch"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mixture as ids: doc_id, domain, lang, source, tokens, epoch."""
    chosen = mix(docs.select("doc_id", "text", "lang", "source"))
    return chosen.select(F.col("_row.doc_id").alias("doc_id"), *LEVELS, "tokens", "epoch")
