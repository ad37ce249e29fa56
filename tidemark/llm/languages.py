"""Language of every text: its family first, then the language within the family.

Both steps use linear support vector machines over hashed byte n-grams, one for every two classes.
A machine inside a family sees only the languages that are easily confused, so its weights go to
what tells these apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tidemark.llm.linear import fit, frequencies, mean_weights, sample_per_class
from tidemark.sources.tables import read_table

FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca"),
    "slavic": ("ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr"),
}
SIZES = (1, 2, 3)
SAMPLE_PER_LANGUAGE = 400
UNKNOWN = "und"


def family(language: str) -> str:
    """The language's family; a language outside all of them is a family of its own."""
    return next((name for name, members in FAMILIES.items() if language in members), language)


class OneVersusOne:
    """A machine for every two of some classes; columns of `weights` belong to `pairs`."""

    def __init__(self, x: np.ndarray, names: np.ndarray) -> None:
        self.classes = sorted(set(names))
        self.pairs = list(combinations(range(len(self.classes)), 2))
        fitted = []
        for a, b in self.pairs:
            rows = np.isin(names, [self.classes[a], self.classes[b]])
            fitted.append(fit(x[rows], names[rows] == self.classes[a], "hinge"))
        self.weights = np.array([w for w, _ in fitted], np.float32).reshape(-1, x.shape[1]).T
        self.bias = np.array([b for _, b in fitted])

    def choose(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the class with the most support, and the weakest of its comparisons as 0 to 1."""
        chance = 1 / (1 + np.exp(-np.clip(2 * (margins + self.bias), -50, 50)))
        support = np.zeros((len(margins), len(self.classes)))
        weakest = np.ones_like(support)
        for k, (a, b) in enumerate(self.pairs):
            for one, p in ((a, chance[:, k]), (b, 1 - chance[:, k])):
                support[:, one] += p
                weakest[:, one] = np.minimum(weakest[:, one], p)
        best = support.argmax(1)
        return best, weakest[np.arange(len(best)), best]


class LanguageModel:
    """A machine among families and one within each family."""

    def __init__(self, x: np.ndarray, languages: np.ndarray) -> None:
        families = np.array([family(x) for x in languages], object)
        self.top = OneVersusOne(x, families)
        self.within = [OneVersusOne(x[families == f], languages[families == f]) for f in self.top.classes]
        self.weights = np.concatenate([m.weights for m in (self.top, *self.within)], 1)

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Language and score of each text."""
        margins = mean_weights(texts, self.weights, SIZES)
        at = len(self.top.pairs)
        chosen, score = self.top.choose(margins[:, :at])
        names = np.empty(len(chosen), object)
        for k, machine in enumerate(self.within):
            rows = chosen == k
            best, sure = machine.choose(margins[rows, at:at + len(machine.pairs)])
            names[rows] = np.array(machine.classes, object)[best]
            score[rows] *= sure
            at += len(machine.pairs)
        return names, score


def learn_languages(documents: DataFrame, learn: Column, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Fit on about `per_language` whole texts of each language among rows where `learn` holds."""
    known = documents.where(learn & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "text", "lang")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 256):
                part = batch.slice(k, 256)
                x = frequencies(part["text"], SIZES)
                yield pa.RecordBatch.from_pydict(
                    {"lang": part["lang"], "x": pa.array([r.tobytes() for r in x], pa.binary())})

    sample = sample_per_class(known, F.col("doc_id"), "lang", per_language)
    rows = sample.mapInArrow(measure, "lang string, x binary").toArrow()
    if not rows.num_rows:
        return None
    order = np.argsort(rows["lang"].to_numpy(), kind="stable")
    x = np.frombuffer(b"".join(rows["x"].to_pylist()), np.float32).reshape(len(order), -1)
    return LanguageModel(x[order], rows["lang"].to_numpy()[order])


def identify_languages(documents: DataFrame, learn: Column, per_language: int = SAMPLE_PER_LANGUAGE,
                       judge: Column | None = None) -> DataFrame:
    """`documents`, or those where `judge` holds, with lang_pred, a language among those learnt, and
    score, from 0 to 1.

    Columns of these names are replaced. Texts that are null or have no letter get "und" and score
    0, and so does every text if no row may be learnt from.
    """
    model = learn_languages(documents, learn, per_language)
    rest = (documents if judge is None else documents.where(judge)).drop("lang_pred", "score")
    types = StructType([*rest.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, score = model.predict(batch["text"]) if model and len(batch) else ([UNKNOWN] * len(batch), np.zeros(len(batch)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(score, pa.float64())],
                [*batch.schema.names, "lang_pred", "score"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return rest.mapInArrow(predict, types).withColumns({
        "lang_pred": F.when(letters, F.col("lang_pred")).otherwise(UNKNOWN),
        "score": F.when(letters, F.col("score")).otherwise(0.0)})


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by a model that has not seen the held-out quarter of them."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    return identify_languages(documents, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")
