"""Sampling of documents so that a corpus meets target shares of tokens.

Iterative proportional fitting ("raking") scales the tokens of each combination of source, language
and topic until the totals by source, by language and by topic all meet their targets. What a
combination should hold against what it has gives its documents' chance to be drawn. A combination
that runs short gives all it has, and the others make up for it, so a rare one never shrinks the mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import cut_lineage
from tidemark.sources.tables import read_table

MARGINS = ("source", "lang", "topic")
POWER = 0.7
KEEP = 0.3
ROUNDS_PER_CHECK = 4
MOST_CHECKS = 25
TOLERANCE = 1e-6
MOST_PULL = 1e6
MOST_BROADCAST_ROWS = 100_000
WORD = r"[^\x20\x09-\x0D]+"


def content_kind(text: Column) -> Column:
    """A coarse topic for corpora that carry none: table, note (under 1,000 characters) or prose."""
    return F.when(text.contains(" | "), "table").when(F.length(text) >= 1000, "prose").otherwise("note")


def tempered_shares(cells: DataFrame, power: float = POWER) -> DataFrame:
    """`cells` with a target share for each margin: its tokens to `power`, scaled to a sum of 1."""
    for name in MARGINS:
        sizes = cells.groupBy(name).agg(F.pow(F.sum("tokens"), power).alias("size"))
        whole = sizes.agg(F.sum("size")).first()[0] or 1.0
        own = F.pow(F.sum("tokens").over(Window.partitionBy(name)), power)
        cells = cells.withColumn(f"share_{name}", own / whole)
    return cells


def reachable_shares(cells: DataFrame, size: float) -> DataFrame:
    """`cells` with wanted_<margin>, the share_<margin> given, and share_<margin> within reach.

    In a mix of `size` tokens, sources, languages or topics with too few tokens get the share that
    they can fill, and the others of their margin grow in proportion.
    """
    for name in MARGINS:
        most, wanted = F.sum("tokens") / F.lit(size), F.first(f"share_{name}")
        values = cut_lineage(cells.groupBy(name).agg(most.alias("most"), wanted.alias("wanted")))
        scale, higher = 0.0, 1.0
        while higher > scale * (1 + 1e-9):
            scale = higher
            short = F.col("most") < F.col("wanted") * scale
            filled, rest = values.agg(F.sum(F.when(short, F.col("most")).otherwise(0.0)),
                                      F.sum(F.when(short, 0.0).otherwise(F.col("wanted")))).first()
            higher = (1 - filled) / rest if rest else scale
        own = F.sum("tokens").over(Window.partitionBy(name)) / F.lit(size)
        cells = cells.withColumn(f"wanted_{name}", F.col(f"share_{name}")) \
            .withColumn(f"share_{name}", F.least(own, F.col(f"share_{name}") * scale))
    return cells


def rake(cells: DataFrame, size: float | None = None) -> DataFrame:
    """`cells` with weight, their shares once the totals of every margin meet its target share.

    `cells` has one row per combination of `MARGINS`, with tokens and share_<margin>. In a mix of
    `size` tokens no combination weighs more than its tokens; without it there is no such bound.
    Stops when no total is off by more than `TOLERANCE`, or after `MOST_CHECKS` * `ROUNDS_PER_CHECK`
    rounds, as targets that contradict the empty combinations cannot all be met.
    """
    total = lambda name, weight: F.sum(weight).over(Window.partitionBy(name))
    whole = cells.agg(F.sum("tokens")).first()[0] or 1
    most = F.col("tokens") / F.lit(float(size)) if size else F.lit(float("inf"))
    # `pull` is the weight without the bound, so a combination can fall below its bound again.
    pull = F.col("pull")
    weight = F.least(pull, most)
    cells = cut_lineage(cells.withColumn("pull", F.col("tokens") / F.lit(float(whole))))
    for _ in range(MOST_CHECKS):
        for name in MARGINS * ROUNDS_PER_CHECK:
            share = F.col(f"share_{name}")
            full = total(name, F.when(pull >= most, most).otherwise(0.0))
            free = total(name, F.when(pull < most, pull).otherwise(0.0))
            factor = F.when((free > 0) & (share > full), (share - full) / free) \
                .when(free + full > 0, share / (free + full)).otherwise(0.0)
            cells = cells.withColumn("pull", F.least(pull * factor, most * MOST_PULL))
        cells = cut_lineage(cells)
        off = cells.select(*(F.abs(total(name, weight) - F.col(f"share_{name}")).alias(name) for name in MARGINS))
        if (off.agg(F.max(F.greatest(*MARGINS))).first()[0] or 0.0) <= TOLERANCE:
            break
    return cells.withColumn("weight", weight).drop("pull")


def unmet_shares(cells: DataFrame) -> DataFrame:
    """Raked `cells` with unmet: margin, wanted and reached share of its values that fall short."""
    shares = []
    for name in MARGINS:
        cells = cells.withColumn(f"reached_{name}", F.sum("weight").over(Window.partitionBy(name)))
        shares.append(F.struct(F.lit(name).alias("margin"), F.col(f"wanted_{name}").alias("wanted"),
                               F.col(f"reached_{name}").alias("reached"), F.col(f"share_{name}").alias("share")))
    short = F.filter(F.array(*shares), lambda s: F.least(s["share"], s["reached"] + TOLERANCE) < s["wanted"] * (1 - 1e-9))
    return cells.withColumn("unmet", F.transform(short, lambda s: F.struct(
        s["margin"].alias("margin"), s["wanted"].alias("wanted"), s["reached"].alias("reached"))))


def mix_sources(documents: DataFrame, power: float = POWER, seed: int = 0, keep: float = KEEP) -> DataFrame:
    """`documents` with topic, n_tokens, chance, unmet and sampled.

    Target shares by source, language and topic are their tokens to `power`: 1 keeps the corpus as
    it is, 0 makes all sources equal. The mix has about `keep` of all tokens and no document twice.
    `unmet` lists which of the document's source, language and topic have too few tokens for their
    share, with the share wanted and the one reached. `sampled` tells whether the document is drawn, the same way each time. A
    missing topic column is replaced by `content_kind`; other columns of these names are replaced.
    Null sources, languages and topics are values of their own. Documents without a word weigh
    nothing and are never drawn; repeated rows are drawn together.
    """
    if "topic" not in documents.columns:
        documents = documents.withColumn("topic", F.coalesce(content_kind(F.col("text")), F.lit("note")))
    documents = documents.withColumn("n_tokens", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
    cells = documents.groupBy(*MARGINS).agg(F.sum("n_tokens").alias("tokens")).where("tokens > 0")
    cells = cut_lineage(cells)
    tokens, count = cells.agg(F.sum("tokens"), F.count("*")).first()
    size = keep * (tokens or 1)
    cells = unmet_shares(rake(reachable_shares(tempered_shares(cells, power), size), size))
    # One struct travels with the documents, under a name that none of their columns has.
    cell = "cell"
    while cell.lower() in {name.lower() for name in documents.columns}:
        cell += "_"
    chances = cells.select(F.struct(
        *MARGINS, "unmet", F.least(F.lit(1.0), F.col("weight") * size / F.col("tokens")).alias("chance")).alias(cell))
    if count <= MOST_BROADCAST_ROWS:
        chances = F.broadcast(chances)
    same = [documents[name].eqNullSafe(chances[cell][name]) for name in MARGINS]
    draw = F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    drawn = documents.drop("chance", "unmet", "sampled").join(chances, same, "left")
    chance = F.when(F.col("n_tokens") > 0, F.col(cell)["chance"]).otherwise(0.0)
    return drawn.withColumn("chance", chance).withColumn("unmet", F.col(cell)["unmet"]) \
        .withColumn("sampled", draw < F.col("chance")).drop(cell)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of every document in a mix with tempered sources, languages and topics, and the draw."""
    return mix_sources(read_table(spark, data_dir, "documents")).select(
        "doc_id", *MARGINS, "n_tokens", "chance", "unmet", "sampled")
