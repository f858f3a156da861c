"""Document quality by a regularised quadratic discriminant.

Each text becomes a row of transformed statistics (logarithms of sizes, square
roots of shares). Per class, mean and covariance come from sums over all
labelled documents; the covariance is shrunk towards its diagonal mean so that
it stays regular. The score is the logistic of the difference of the two log
densities, each a Mahalanobis distance under the class's Cholesky factor.

A null text counts as an empty one, and both are scored. Without labels of both
classes every score is the share of good labels (0.5 without any label).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.language_id import held_out
from blotter.operators.staging import staged
from blotter.session import table_path

SHRINKAGE = 0.05
SOFTENING = 4.0
KEEP_SCORE = 0.7
SYMBOLS = b"#*$%&|<>"
BYTE_KINDS = np.zeros(256, np.uint8)
BYTE_KINDS[[*range(ord("a"), ord("z") + 1), *range(128, 256)]] = 1
BYTE_KINDS[[*range(ord("A"), ord("Z") + 1)]] = 2
BYTE_KINDS[[*range(ord("0"), ord("9") + 1)]] = 3
BYTE_KINDS[[*b" \t\n\r\x0b\x0c"]] = 4
BYTE_KINDS[[*SYMBOLS]] = 5
BYTE_KINDS[[*b"!?"]] = 6
N_STATISTICS = 12


def statistics(text: bytes | None) -> list[float]:
    """Transformed statistics of one UTF-8 text."""
    text = text or b""
    words = text.split()
    size, n_words = max(len(text), 1), max(len(words), 1)
    _, lower, upper, digits, _, symbols, shouts = np.bincount(
        BYTE_KINDS[np.frombuffer(text, np.uint8)], minlength=7
    ).tolist()
    lines = [line for line in text.split(b"\n") if line.strip()]
    same_as_last = sum(map(bytes.__eq__, words, words[1:]))
    shares = (
        upper / max(lower + upper, 1),
        digits / size,
        symbols / size,
        shouts / size,
        (size - lower - upper) / size,
        same_as_last / n_words,
        words.count(b"|") / n_words,
        1 - len(set(lines)) / max(len(lines), 1),
    )
    lengths = np.log1p(len(words)), np.log1p(sum(map(len, words)) / n_words), np.log1p(len(lines) / n_words * 100)
    # Words repeat more in longer texts, so their variety is measured on a logarithmic scale.
    variety = np.log1p(len(set(words))) / np.log1p(n_words)
    return [*map(float, lengths), float(variety), *(share**0.5 for share in shares)]


def document_statistics(docs: DataFrame) -> DataFrame:
    """`(doc_id, x)`, x the statistics of every document."""

    def run(batches):
        for batch in batches:
            rows = [statistics(t) for t in batch["text"].cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "x"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, x array<double>")


class QuadraticDiscriminant:
    """Class means, inverse Cholesky factors, and log weights of class 0 and class 1."""

    def __init__(self, counts: list[float], sums: list[np.ndarray], products: list[np.ndarray]):
        """`counts`, `sums` of x and `products` of x x' hold class 0, then class 1."""
        self.share = (counts[1] + 1) / (sum(counts) + 2)
        self.classes = []
        for count, total, product in zip(counts, sums, products) if min(counts) > 1 else ():
            mean = total / count
            covariance = product / count - np.outer(mean, mean)
            even = np.eye(len(mean)) * max(np.trace(covariance) / len(mean), 1e-6)
            factor = np.linalg.cholesky((1 - SHRINKAGE) * covariance + SHRINKAGE * even)
            self.classes.append((mean, np.linalg.inv(factor), np.log(np.diag(factor)).sum()))

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Between 0 and 1; higher where class 1 is likelier."""
        if not self.classes:
            return np.full(len(x), self.share)
        bad, good = (-0.5 * (((x - m) @ inverse.T) ** 2).sum(axis=1) - size for m, inverse, size in self.classes)
        odds = np.log(self.share / (1 - self.share)) + (good - bad) / SOFTENING
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def fit_quality(labelled: DataFrame) -> QuadraticDiscriminant:
    """Fit on all rows of `labelled (x, quality)` whose quality is 0 or 1, from one aggregate."""
    pairs = [(i, j) for i in range(N_STATISTICS) for j in range(i + 1)]
    found = {
        row["quality"]: row
        for row in labelled.filter("quality IN (0, 1)")
        .groupBy("quality")
        .agg(
            F.count("*").alias("n"),
            F.array(*(F.sum(F.col("x")[i]) for i in range(N_STATISTICS))).alias("sums"),
            F.array(*(F.sum(F.col("x")[i] * F.col("x")[j]) for i, j in pairs)).alias("products"),
        )
        .collect()
    }
    counts, sums, products = [], [], []
    for quality in (0, 1):
        row = found.get(quality)
        product = np.zeros((N_STATISTICS, N_STATISTICS))
        for (i, j), value in zip(pairs, row["products"] if row else ()):
            product[i, j] = product[j, i] = value
        counts.append(row["n"] if row else 0)
        sums.append(np.array(row["sums"] if row else [0.0] * N_STATISTICS))
        products.append(product)
    return QuadraticDiscriminant(counts, sums, products)


def score_quality(measured: DataFrame, model: QuadraticDiscriminant) -> DataFrame:
    """`(doc_id, score)` of every row of `measured (doc_id, x)`."""

    def run(batches):
        for batch in batches:
            x = np.array(batch["x"].to_pylist(), np.float64).reshape(-1, N_STATISTICS)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.scores(x))], ["doc_id", "score"])

    kind = measured.schema["doc_id"].dataType.simpleString()
    return measured.select("doc_id", "x").mapInArrow(run, f"doc_id {kind}, score double")


def quality_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labelled ones."""
    measured = staged(document_statistics(spark.read.parquet(table_path(sf_dir, "documents"))))
    labels = spark.read.parquet(table_path(sf_dir, "labels")).select("doc_id", "quality")
    model = fit_quality(measured.filter(~held_out(4, 2)).join(labels, "doc_id"))
    return score_quality(measured, model).select(
        "doc_id",
        held_out(4, 2).alias("held_out"),
        "score",
        (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"),
    )
