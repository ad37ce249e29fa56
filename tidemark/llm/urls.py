"""Allow or block decisions for URLs: fixed rules first, a trained classifier for the rest.

The classifier is a logistic regression over hashed character n-grams of host and path, fitted on
a small table of labelled URLs.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.linear import fit, frequencies, mean_weights, sample_per_class
from tidemark.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"
SIZES = (3, 4, 5)
SAMPLE_PER_VERDICT = 1500

#: Host and path start of each rule with its verdict.
RULES = {"org/": ALLOW, "example.org/es/": BLOCK, "example.org/en/1": BLOCK, "com/fr/": ALLOW,
         "com/de/": BLOCK}


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path of a URL; both empty without "://"."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)"))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule for the host or a domain above it whose path starts the URL's; else null."""
    longest = sorted(rules, key=lambda rule: (-len(rule), rule))
    fits = []
    for rule in longest:
        domain, slash, start = rule.partition("/")
        own = (host == domain) | F.endswith(host, F.lit(f".{domain}"))
        fits.append(F.when(own & F.startswith(path, F.lit(slash + start)), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def address(host: Column, path: Column) -> Column:
    return F.concat(F.lit("^"), host, path, F.lit("$"))


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: dict[str, str] = RULES,
               per_verdict: int = SAMPLE_PER_VERDICT) -> DataFrame:
    """page_id, host, path, rule and verdict ("allow" or "block") of every page's `url`.

    `labelled` (url, verdict) is what the classifier learns from, about `per_verdict` URLs of each
    verdict; it judges the pages that no rule fits. With one verdict among them, or none, those
    pages get that one, or "allow". URLs that are null or have no "://" have empty host and path
    and are judged like others; repeated rows are judged alike.
    """
    host, path = split_url(F.col("url"))
    known = labelled.where(F.col("verdict").isin(ALLOW, BLOCK)).select(address(host, path).alias("url"), "verdict")
    # About `per_verdict` short strings of each of two verdicts.
    sample = sample_per_class(known.distinct(), F.col("url"), "verdict", per_verdict).orderBy("url", "verdict").toArrow()
    verdicts = set(sample["verdict"].to_pylist())
    default = verdicts.pop() if len(verdicts) == 1 else None if verdicts else ALLOW
    weights, bias = None, 0.0
    if default is None:
        weights, bias = fit(frequencies(sample["url"], SIZES), sample["verdict"].to_numpy() == ALLOW, "logistic")
        weights = weights[:, None]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if default is None:
                urls = pc.binary_join_element_wise(pa.scalar("^"), batch["host"], batch["path"], pa.scalar("$"), "")
                allowed = pa.array(mean_weights(urls, weights, SIZES)[:, 0] + bias >= 0)
                learnt = pc.if_else(allowed, ALLOW, BLOCK)
            else:
                learnt = pa.array([default] * len(batch), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, learnt], [*batch.schema.names, "learnt"])

    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    judged = parts.mapInArrow(judge, "page_id bigint, host string, path string, learnt string")
    rule = fitting_rule(F.col("host"), F.col("path"), rules)
    verdict = F.coalesce(*(F.when(F.col("rule") == r, v) for r, v in rules.items()), F.col("learnt"))
    return judged.withColumn("rule", rule).select("page_id", "host", "path", "rule", verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page's URL; what the rules settle serves as the labelled table."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    rule = fitting_rule(*split_url(F.col("url")), RULES)
    verdict = F.coalesce(*(F.when(rule == r, v) for r, v in RULES.items()))
    return judge_urls(pages, pages.select("url", verdict.alias("verdict")))
