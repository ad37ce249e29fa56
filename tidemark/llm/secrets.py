"""Secrets in texts: known formats, and strings too random to be words.

Strings of letters, digits and a few signs are candidates. A window slides over each one, and the
counts of its characters are kept up to date step by step, which gives the Shannon entropy of every
window. Random hexadecimal strings reach less entropy than random mixed ones, so each class of
characters has a threshold of its own. An allow-list spares random-looking strings that are no secret.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table

ASSIGNED = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kinds of known formats in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "entropy")
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_="
CANDIDATE = r"[A-Za-z0-9+/_=]{20,}"
WINDOW = 20
#: Characters of a candidate, and the bits per character from which a window counts as random.
CLASSES = ((r"^[0-9a-fA-F]+$", 3.0), (r"^[A-Za-z]+$", 3.9), (r"^[A-Za-z0-9]+$", 3.7), ("", 3.8))
#: Harmless strings: placeholders, runs of the alphabet, numbers, words joined by signs as in paths, and
#: words joined by capitals. No pattern tries a string in more than one way, however long it is.
ALLOWED = (r"(?i)example|placeholder|abcdefgh|01234567|x{6}", r"^[0-9/_=+]++$", r"^[A-Za-z]*+[/=_+][A-Za-z/=_+]*+$",
           r"^[a-z]*+(?:[A-Z][a-z]{2,}+)++$")

SPAN = "array<struct<start:int,kind:int,end:int>>"
PART = "array<struct<start:int,text:string>>"


def find_spans(text: Column, pattern: str, kind: str, keep: Callable[[Column], Column] | None = None) -> Column:
    """Start, kind and end, in code points, of the matches of `pattern` that `keep` accepts."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # What lies between the matches gives their places.
    between = F.split(text, pattern, -1)
    steps = F.zip_with(F.slice(between, 1, F.size(matches)), matches,
                       lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("match")))

    def step(state: Column, at: Column) -> Column:
        start = state["at"] + at["gap"]
        end = start + F.length(at["match"])
        span = F.array(F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end")))
        kept = F.concat(state["spans"], span)
        if keep:
            kept = F.when(keep(at["match"]), kept).otherwise(state["spans"])
        return F.struct(end.alias("at"), kept.alias("spans"))

    none = F.array().cast(SPAN)
    found = F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("spans")), step)["spans"]
    return F.when(text.rlike(pattern), found).otherwise(none)


def find_candidates(text: Column) -> Column:
    """Start, in code points, and text of the strings that may hold a random part."""
    matches = F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))
    steps = F.zip_with(F.slice(F.split(text, CANDIDATE, -1), 1, F.size(matches)), matches,
                       lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("match")))

    def step(state: Column, at: Column) -> Column:
        start = state["at"] + at["gap"]
        found = F.array(F.struct(start.alias("start"), at["match"].alias("text")))
        return F.struct((start + F.length(at["match"])).alias("at"), F.concat(state["found"], found).alias("found"))

    none = F.array().cast(PART)
    found = F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("found")), step)["found"]
    return F.when(text.rlike(CANDIDATE), found).otherwise(none)


def outside(candidate: Column, known: Column) -> Column:
    """The parts of a candidate that none of the sorted `known` spans covers."""
    start, text = candidate["start"], candidate["text"]
    end = start + F.length(text)
    part = lambda a, b: F.array(F.struct(a.alias("start"), F.substring(text, a - start + 1, b - a).alias("text")))

    def step(state: Column, span: Column) -> Column:
        before = F.when(span["start"] > state["at"], F.concat(state["parts"], part(state["at"], span["start"])))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.coalesce(before, state["parts"]).alias("parts"))

    touching = F.filter(known, lambda k: (k["start"] < end) & (start < k["end"]))
    left = F.aggregate(touching, F.struct(start.alias("at"), F.array().cast(PART).alias("parts")), step,
                       lambda s: F.when(s["at"] < end, F.concat(s["parts"], part(s["at"], end))).otherwise(s["parts"]))
    return F.when(F.size(touching) > 0, left).otherwise(F.array(candidate))


def random_part(candidate: Column) -> Column:
    """First and last place (from 0) of windows whose entropy reaches the candidate's threshold."""
    threshold = F.coalesce(*(F.when(candidate.rlike(chars), bits) for chars, bits in CLASSES))
    places = F.transform(F.split(candidate, ""), lambda c: F.instr(F.lit(ALPHABET), c))
    # Each character with the one that leaves the window as it enters; 0 stands for none.
    steps = F.zip_with(places, F.concat(F.array_repeat(F.lit(0), WINDOW), F.slice(places, 1, F.length(candidate) - WINDOW)),
                       lambda new, old: F.struct(new.alias("new"), old.alias("old")))
    weight = lambda n: F.when(n > 1, n * F.log2(n)).otherwise(0.0)

    def slide(state: Column, step: Column) -> Column:
        new, old, i = step["new"], step["old"], state["i"] + 1
        counts = state["counts"]
        more, less = F.get(counts, new), F.get(counts, old)
        change = F.when(new == old, 0.0).otherwise(
            weight(more + 1) - weight(more) + F.when(old > 0, weight(less - 1) - weight(less)).otherwise(0.0))
        total = state["total"] + change
        full = (i >= WINDOW) & (F.log2(F.lit(float(WINDOW))) - total / WINDOW >= state["threshold"])
        return F.struct(
            i.alias("i"), state["threshold"].alias("threshold"),
            F.transform(counts, lambda n, k: n + (k == new).cast("int") - ((k == old) & (k > 0)).cast("int")).alias("counts"),
            total.alias("total"),
            F.when(full & (state["first"] < 0), i - WINDOW).otherwise(state["first"]).alias("first"),
            F.when(full, i).otherwise(state["last"]).alias("last"))

    start = F.struct(F.lit(0).alias("i"), threshold.alias("threshold"), F.array_repeat(F.lit(0), len(ALPHABET) + 1).alias("counts"),
                     F.lit(0.0).alias("total"), F.lit(-1).alias("first"), F.lit(-1).alias("last"))
    return F.aggregate(steps, start, slide, lambda s: F.struct(s["first"].alias("first"), s["last"].alias("last")))


def random_spans(text: Column, known: Column, allowed: tuple[str, ...]) -> Column:
    """Random parts of candidates outside `known` spans and outside the allow-list."""
    def suspect(part: Column) -> Column:
        out = F.length(part["text"]) >= WINDOW
        for pattern in allowed:
            out = out & ~part["text"].rlike(pattern)
        return out

    parts = F.filter(F.flatten(F.transform(find_candidates(text), lambda c: outside(c, known))), suspect)
    found = F.transform(parts, lambda p: F.struct(p["start"].alias("at"), random_part(p["text"]).alias("part")))
    return F.transform(F.filter(found, lambda f: f["part"]["first"] >= 0), lambda f: F.struct(
        (f["at"] + f["part"]["first"]).alias("start"), F.lit(KINDS.index("entropy")).alias("kind"),
        (f["at"] + f["part"]["last"]).alias("end")))


def find_secrets(documents: DataFrame, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """`documents` with `known_spans` and `secret_spans`: start, kind and end of secrets in `text`.

    Places count code points from 0, the end is exclusive, `kind` is a place in `KINDS`. Known
    formats are assignments to names such as password, access keys and long hexadecimal strings;
    `secret_spans` adds random strings outside them, unless a pattern of `allowed` spares them.
    Both are sorted and empty for null and empty texts. Columns of these names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    long_value = lambda match: F.length(F.regexp_extract(match, ASSIGNED, 2)) >= 12
    known = F.concat(find_spans(text, ASSIGNED, "assign", long_value), find_spans(text, ACCESS_KEY, "access"),
                     find_spans(text, HEX, "hex"))
    return documents.withColumn("known_spans", F.array_sort(known)).withColumn(
        "secret_spans", F.array_sort(F.concat("known_spans", random_spans(text, F.col("known_spans"), allowed))))


def without_spans(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """`text` with each of the sorted `spans`, or overlapping run of them, replaced by `mark`."""
    def step(state: Column, span: Column) -> Column:
        gap = F.concat(state["out"], F.substring(text, state["at"] + 1, span["start"] - state["at"]), F.lit(mark))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= state["at"], gap).otherwise(state["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    cut = F.aggregate(spans, start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, cut).otherwise(text)


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    kind = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kind(s), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: secrets of each known kind, a digest of their places, and all places."""
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("known_spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    return found.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(listed(F.col("known_spans")), 256).alias("base_sha256"), listed(F.col("secret_spans")).alias("spans"))
