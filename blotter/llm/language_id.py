"""Language identification by a blended-spectrum string kernel.

A text is the set of its n-grams of one to three bytes, ASCII letters in lower
case, each n-gram hashed to one of 32,768 positions. The kernel of two texts is
the number of positions they share, divided by the geometric mean of their set
sizes. Kernel ridge regression, one language against the rest, is fitted in the
space that a set of landmark texts spans (Nystrom). As the kernel is linear in
the sets, the fitted model folds into one weight per position and language, and
a batch of documents is scored by one matrix product.

The model learns from `SAMPLE_ROWS` labelled rows at most, shared evenly by the
`MOST_LANGUAGES` most frequent languages and chosen by a hash of `doc_id`; rows
of null `lang` or without a letter teach nothing. A text that is null or has no letter is `und` with score
0, and so is every text if there was nothing to learn from.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from blotter.operators.staging import staged
from blotter.session import table_path

UNDETERMINED = "und"
POSITIONS = 1 << 15
SAMPLE_ROWS = 2000
MOST_LANGUAGES = 500
LANDMARKS = 400
RIDGE = 1e-2
ROWS_AT_ONCE = 128
LETTER = regex.compile(r"\p{L}")


def has_letter(text: str | None) -> bool:
    return bool(text and LETTER.search(text))


def ngram_positions(text: str) -> np.ndarray:
    """One flag per position: whether an n-gram of the text falls on it."""
    present = np.zeros(POSITIONS, np.bool_)
    code = np.frombuffer(text.encode().lower(), np.uint8).astype(np.uint32)
    for size in range(1, 4):
        if size > 1:
            code = code[:-1] * np.uint32(0x01000193) + later[size - 1 :]
        else:
            later = code
        present[(code * np.uint32(2654435761)) >> np.uint32(17)] = True
    return present


def _unit(present: np.ndarray) -> np.ndarray:
    rows = present.astype(np.float32)
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


class LanguageModel:
    """Weights per n-gram position and language."""

    def __init__(self, languages: list[str], weights: np.ndarray):
        self.languages, self.weights = languages, weights

    @classmethod
    def fit(cls, present: np.ndarray, labels: list[str]) -> LanguageModel:
        """Nystrom features from evenly spread landmarks, then ridge regression on them."""
        languages = sorted(set(labels))
        if not languages:
            return cls([], np.zeros((POSITIONS, 0), np.float32))
        landmarks = _unit(present[np.linspace(0, len(present) - 1, min(LANDMARKS, len(present))).astype(int)])
        values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
        kept = values > 1e-6 * values[-1]
        to_features = vectors[:, kept] / np.sqrt(values[kept])
        kernel = np.concatenate(
            [_unit(present[n : n + ROWS_AT_ONCE]) @ landmarks.T for n in range(0, len(present), ROWS_AT_ONCE)]
        )
        features = kernel @ to_features
        targets = np.array([[x == y for y in languages] for x in labels], np.float64)
        gram = features.T @ features + RIDGE * np.eye(features.shape[1])
        fitted = np.linalg.solve(gram, features.T @ targets)
        return cls(languages, (landmarks.T @ (to_features @ fitted)).astype(np.float32))

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The best language of each text, and its score between 0 and 1."""
        names, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
        rows = [n for n, text in enumerate(texts) if self.languages and has_letter(text)]
        for start in range(0, len(rows), ROWS_AT_ONCE):
            part = rows[start : start + ROWS_AT_ONCE]
            fit = _unit(np.stack([ngram_positions(texts[n]) for n in part])) @ self.weights
            for n, best, score in zip(part, fit.argmax(axis=1), fit.max(axis=1)):
                names[n], scores[n] = self.languages[best], float(np.clip(score, 0, 1))
        return names, scores


def fit_languages(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit on at most `sample_rows` of `docs (doc_id, text, lang)`."""
    labelled = docs.filter("lang IS NOT NULL AND text IS NOT NULL")
    sizes = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MOST_LANGUAGES)
    sizes = staged(sizes)
    share = sample_rows / max(sizes.count(), 1)
    # Uniform from 0 to the language's row count, so every language has its rows spread alike.
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32)) / F.lit(1 << 32) * F.col("count")
    sample = (
        labelled.select("doc_id", "text", "lang")
        .join(F.broadcast(sizes), "lang")
        .filter(draw < share)
        .select("text", "lang", draw.alias("draw"))
    )

    def run(batches):
        for batch in batches:
            batch = batch.filter(pa.array([has_letter(t) for t in batch["text"].to_pylist()], pa.bool_()))
            flags = [np.packbits(ngram_positions(t)).tobytes() for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(flags, pa.binary()), batch["lang"], batch["draw"]], ["flags", "lang", "draw"]
            )

    drawn = sample.mapInArrow(run, "flags binary, lang string, draw double").orderBy("draw", "lang", "flags")
    rows = sorted((row["lang"], bytes(row["flags"])) for row in drawn.limit(sample_rows).collect())
    present = np.array([np.unpackbits(np.frombuffer(x, np.uint8)) for _, x in rows], np.bool_)
    return LanguageModel.fit(present, [lang for lang, _ in rows])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """`(doc_id, lang_pred, score)` of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            names, scores = shared.value.predict(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")


def with_known_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of `docs` whose text has a letter, however short, with the language that each text
    is written in as `text_lang`. A null `lang` becomes that language too. If there was nothing
    to learn from, both are `lang` as it was."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("text_lang")

    def run(batches):
        for batch in batches:
            batch = batch.filter(pa.array([has_letter(t) for t in batch["text"].to_pylist()], pa.bool_()))
            names, _ = shared.value.predict(batch["text"].to_pylist())
            found = pa.array([None if name == UNDETERMINED else name for name in names], batch["lang"].type)
            at = batch.schema.get_field_index("lang")
            known = batch.set_column(at, batch.schema.field(at), pc.coalesce(batch["lang"], found))
            yield known.append_column("text_lang", pc.coalesce(found, batch["lang"]))

    return docs.mapInArrow(run, StructType([*docs.schema, StructField("text_lang", docs.schema["lang"].dataType)]))


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from learning: its id's CRC-32 leaves `part` modulo `parts`."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def language_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    model = fit_languages(docs.filter(~held_out(5, 0)))
    return identify_languages(docs, model).select("doc_id", held_out(5, 0).alias("held_out"), "lang_pred", "score")
