"""Mix sources to target weights by raking, and sample documents accordingly.

Tokens are summed per cell of (source, language, topic).  Iterative
proportional fitting gives every source, language and topic a factor: one margin
after the other, its factors are set so that the shares of its values are the
wanted ones, until all margins fit.  A cell's weight is the product of its three
factors.  Keep probabilities are these weights times one number, at most 1, such
that the expected number of tokens kept is the wanted share of all.  Documents
are drawn by a seeded hash of their id, so a rerun keeps the same ones; rows with
one id in one cell are kept or dropped together.

Cells and factors are tables, so any number of sources is raked, each on its own.
NULL is a value like any other.  Documents without tokens count as one token.
Wanted shares can contradict each other, as when a source exists in one language
only; then the fit ends once a round brings it no closer, with the last margin as wanted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapsync.llm.frequent_keys import join_counted
from snapsync.llm.row_keys import ROW, with_row_key
from snapsync.session import new_workspace

NONE = "(none)"
MARGINS = ("source", "lang", "topic")
LEAST_SHARE = 1e-9


def text_shape(text: str) -> Column:
    """A coarse topic told from the text's shape, for corpora without topic labels."""
    words = F.greatest(F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(r"\S+")), F.lit(1))
    bars = F.regexp_count(text, F.lit(r" \| "))
    signs = F.regexp_count(text, F.lit(r"[^\w\s.,;:|'\x22-]{2}(\s|$)"))
    return (
        F.when(F.coalesce(bars, F.lit(0)) * 4 > words, "table")
        .when(F.coalesce(signs, F.lit(0)) * 4 > words, "markup")
        .when(words < 100, "note")
        .when(words < 1000, "article")
        .otherwise("book")
    )


def wanted_shares(cells: DataFrame, margin: str, given: dict[str, float], power: float) -> DataFrame:
    """The wanted share of every value of a margin, with a factor of 1 to start from.

    Values without a given share divide what the given ones leave, in proportion to
    their tokens raised to ``power``: 1 leaves their proportions, 0 makes them equal.
    A share given for a value that no document has is left to the others.
    """
    sums = cells.groupBy(margin).agg(F.sum("tokens").alias("tokens"))
    asked = F.lit(None).cast("double")
    if given:
        asked = F.create_map(*[F.lit(x) for value, share in given.items() for x in (value, float(share))])[F.col(margin)]
    sums = sums.select(margin, asked.alias("asked"), F.pow("tokens", F.lit(power)).alias("part"))
    total = sums.agg(F.sum("asked").alias("asked"), F.sum(F.when(F.col("asked").isNull(), F.col("part"))).alias("rest")).first()
    taken = total.asked or 0.0
    left = max(0.0, 1 - taken) if total.rest else 0.0
    share = F.coalesce(F.col("asked"), F.col("part") * F.lit(left / (total.rest or 1.0))) / F.lit(taken + left or 1.0)
    return sums.select(margin, F.greatest(share, F.lit(LEAST_SHARE)).alias("wanted"), F.lit(1.0).alias("factor"), F.lit(1.0).alias("error"))


def weighted(cells: DataFrame, factors: dict[str, DataFrame]) -> DataFrame:
    """The cells with ``weight``, the product of the given margins' factors."""
    for margin, table in factors.items():
        cells = cells.join(table.select(margin, F.col("factor").alias(f"{margin}_factor")), margin)
    product = F.lit(1.0)
    for margin in factors:
        product = product * F.col(f"{margin}_factor")
    return cells.withColumn("weight", product).drop(*[f"{margin}_factor" for margin in factors])


def rake(cells: DataFrame, wanted: dict[str, DataFrame], folder: str, rounds: int = 50, tolerance: float = 1e-3) -> dict[str, DataFrame]:
    """Factors with which every value's share of the weighted tokens is within ``tolerance`` of the wanted one.

    Each step stores one margin's factors, so plans stay short and a lost executor
    costs one step.
    """
    spark, factors = cells.sparkSession, {}

    def store(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    for margin, table in wanted.items():
        factors[margin] = store(table, f"{margin}-0")
    total, before = F.lit(float(cells.agg(F.sum("tokens")).first()[0] or 1)), float("inf")
    for round_no in range(1, rounds + 1):
        for margin in wanted:
            others = weighted(cells, {m: t for m, t in factors.items() if m != margin})
            sums = others.groupBy(margin).agg((F.sum(F.col("tokens") * F.col("weight")) / total).alias("share"))
            fitted = factors[margin].join(sums, margin).select(
                margin, "wanted", (F.col("wanted") / F.col("share")).alias("factor"),
                F.abs(F.col("share") * F.col("factor") / F.col("wanted") - 1).alias("error"),
            )
            factors[margin] = store(fitted, f"{margin}-{round_no}")
        errors = [t.select("error") for t in factors.values()]
        worst = reduce(DataFrame.unionByName, errors).agg(F.max("error")).first()[0] or 0.0
        if worst <= tolerance or worst > 0.98 * before:
            break
        before = worst
    return factors


def keep_factor(cells: DataFrame, share: float) -> float | None:
    """The number f with which ``min(1, f * weight)`` keeps ``share`` of the tokens; None if that is all of them.

    Cells that reach 1 leave the others more to keep; this is repeated until no more do.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    factor, full = 0.0, None
    while True:
        whole = F.col("weight") * F.lit(factor) >= 1
        found = cells.agg(
            F.coalesce(F.sum(F.when(whole, F.col("tokens"))), F.lit(0)).alias("full"),
            F.sum(F.when(~whole, F.col("tokens") * F.col("weight"))).alias("open"),
        ).first()
        if share >= 1 or not found.open:
            return None
        if found.full == full:
            return factor
        full, factor = found.full, max(factor, (share * total - found.full) / found.open)


def mix_to_targets(
    docs: DataFrame,
    targets: dict[str, dict[str, float]] | None = None,
    keep_share: float = 0.8,
    power: float = 0.7,
    seed: int = 11,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    lang_col: str = "lang",
    topic_col: str | None = None,
) -> DataFrame:
    """All documents with ``source``, ``lang``, ``topic``, ``weight``, ``probability`` and ``kept``.

    ``targets`` gives wanted shares per margin (``source``, ``lang``,
    ``topic``); a margin or value left out is wanted with its own share raised
    to ``power``.
    """
    spark = docs.sparkSession
    topic = F.col(topic_col) if topic_col else text_shape(text_col)
    tokens = F.greatest(F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(r"\S+")), F.lit(1))
    label = lambda c: F.coalesce(c.cast("string"), F.lit(NONE))
    described = docs.select(
        F.col(id_col).alias("doc_id"),
        label(F.col(source_col)).alias("source"),
        label(F.col(lang_col)).alias("lang"),
        label(topic).alias("topic"),
        tokens.cast("long").alias("tokens"),
    )
    folder = new_workspace(spark, "mixture")
    described.write.parquet(f"{folder}/rows")  # small rows, so that the texts are searched only once
    rows = spark.read.parquet(f"{folder}/rows")
    rows.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("documents")).write.parquet(f"{folder}/cells")
    cells = spark.read.parquet(f"{folder}/cells")

    wanted = {m: wanted_shares(cells, m, (targets or {}).get(m, {}), power) for m in MARGINS}
    weighted(cells, rake(cells, wanted, folder)).write.parquet(f"{folder}/weights")
    weights = spark.read.parquet(f"{folder}/weights")
    factor = keep_factor(weights, keep_share)
    chance = F.lit(1.0) if factor is None else F.least(F.lit(1.0), F.col("weight") * F.lit(factor))
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 40)) / (1 << 40)
    table = weights.select(*MARGINS, "documents", "weight", chance.alias("probability"))
    return (
        join_counted(rows, table, list(MARGINS), "documents")
        .withColumn("kept", draw < F.col("probability"))
        .select("doc_id", *MARGINS, "weight", "probability", "kept")
    )


def sample_mixture(docs: DataFrame, **options) -> DataFrame:
    """The documents that the mixture keeps, with their own columns."""
    keyed = with_row_key(docs)
    kept = mix_to_targets(keyed, id_col=ROW, **options).where("kept").select(F.col("doc_id").alias(ROW))
    return keyed.join(kept, ROW, "left_semi").select(*docs.columns)
