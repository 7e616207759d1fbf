"""Language identification with a small convolutional network over bytes, trained with numpy."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedvault.llm.work import computed, written

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
UNKNOWN = "und"


def windows(text: str) -> np.ndarray:
    """A text's UTF-8 bytes in rows of ``WINDOW``, the last filled up with spaces."""
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    return np.pad(raw, (0, -len(raw) % WINDOW), constant_values=32).reshape(-1, WINDOW)


@dataclass
class ByteNetwork:
    """Filters of several widths slide over one-hot bytes, so each is a table by place and byte;
    the largest response of each filter in a window feeds a softmax over the languages."""

    languages: list[str]
    filters: list[np.ndarray]  # per width: place x byte x filter
    weights: np.ndarray
    bias: np.ndarray

    def _responses(self, x: np.ndarray) -> Iterator[np.ndarray]:
        for table in self.filters:
            n = WINDOW - len(table) + 1
            total = table[0].take(x[:, :n], axis=0)
            for place in range(1, len(table)):
                total += table[place].take(x[:, place : place + n], axis=0)
            yield total

    def probabilities(self, x: np.ndarray, rows: int = 128) -> np.ndarray:
        """Per window, the probability of each language; ``rows`` windows at a time."""
        out = np.empty((len(x), len(self.languages)), np.float32)
        for k in range(0, len(x), rows):
            pooled = np.concatenate([r.max(axis=1) for r in self._responses(x[k : k + rows])], axis=1)
            out[k : k + rows] = _softmax(np.maximum(pooled, 0) @ self.weights + self.bias)
        return out


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(x: np.ndarray, labels: list[str], epochs: int = 4, batch: int = 32, rate: float = 0.01, seed: int = 7) -> ByteNetwork:
    """Fit a network with Adam on labelled windows."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    y = np.array([languages.index(label) for label in labels])
    net = ByteNetwork(
        languages, [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
        rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32), np.zeros(len(languages), np.float32))
    values = [*net.filters, net.weights, net.bias]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    step = 0
    for _ in range(epochs):
        for some in np.array_split(rng.permutation(len(x)), max(1, len(x) // batch)):
            xs, step = x[some], step + 1
            best = [(r.argmax(axis=1), r.max(axis=1)) for r in net._responses(xs)]
            pooled = np.concatenate([m for _, m in best], axis=1)
            hidden = np.maximum(pooled, 0)
            error = _softmax(hidden @ net.weights + net.bias)
            error[np.arange(len(some)), y[some]] -= 1
            error /= len(some)
            back = error @ net.weights.T * (pooled > 0)
            slopes = []
            for k, (table, (at, _)) in enumerate(zip(net.filters, best)):
                slope, own = np.zeros_like(table), back[:, k * FILTERS : (k + 1) * FILTERS]
                for place in range(len(table)):
                    np.add.at(slope[place], (np.take_along_axis(xs, at + place, axis=1), np.arange(FILTERS)), own)
                slopes.append(slope)
            for v, slope, (m, s) in zip(values, [*slopes, hidden.T @ error, error.sum(axis=0)], moments):
                m += 0.1 * (slope - m)
                s += 0.01 * (slope**2 - s)
                v -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return net


def _spread_windows(per_text: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            langs, rows = [], []
            for lang, text in zip(b.column(0).to_pylist(), b.column(1)):
                own = windows(text.as_py())
                some = own[np.unique(np.linspace(0, len(own) - 1, per_text).astype(int))] if len(own) else own
                langs += [lang] * len(some)
                rows += [row.tobytes() for row in some]
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(rows, pa.binary())], ["lang", "bytes"])

    return cut


def labelled_windows(docs: DataFrame, usable: Column, most: int, per_text: int, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """(lang, bytes): up to ``per_text`` windows, spread over the whole text, of each of at most
    ``most`` usable labelled rows a language, chosen by hash of the id."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text")).where(
        usable & F.col("lang").isNotNull() & (F.length("text") > 0))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id"))
    chosen = written(rows.select("id", "lang").withColumn("place", place).where(F.col("place") <= most).select("id", "lang").distinct(), "labelled")
    return rows.join(chosen, ["id", "lang"]).select("lang", "text").mapInArrow(_spread_windows(per_text), "lang string, bytes binary")


def fit_languages(docs: DataFrame, usable: Column | None = None, most: int = 400, per_text: int = 4, **columns: str) -> ByteNetwork | None:
    """A network for the languages of ``docs``, from a bounded sample of its labelled rows; None
    where no row has a label and text.  The sample holds at most ``most * per_text`` windows of
    ``WINDOW`` bytes a language, however long the texts are."""
    found = labelled_windows(docs, F.lit(True) if usable is None else usable, most, per_text, **columns).collect()
    rows = sorted((r.lang, bytes(r.bytes)) for r in found)
    return train(np.frombuffer(b"".join(b for _, b in rows), np.uint8).reshape(-1, WINDOW), [lang for lang, _ in rows]) if rows else None


def _predictor(net: ByteNetwork | None):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            names, scores = [], []
            for text in b.column(b.num_columns - 1):
                text = text.as_py()
                if net is None or not text or not any(map(str.isalpha, text)):
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                rows = windows(text)
                weight = (rows != 32).sum(axis=1) + 1e-3
                mean = np.average(net.probabilities(rows), axis=0, weights=weight)
                names.append(net.languages[int(mean.argmax())])
                scores.append(float(min(1.0, mean.max())))
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], pa.array(names, pa.string()), pa.array(scores, pa.float64())], [*b.schema.names[:-1], "lang_pred", "score"])

    return predict


def identify_languages(docs: DataFrame, net: ByteNetwork | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, lang_pred and score (the language's mean probability over all
    windows of the whole text).

    A text that is null or has no letter is ``und`` with score 0, and so is every text without a
    trained network.  Only the text is looked at; repeated rows get equal results.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text")).mapInArrow(_predictor(net), f"`{id_col}` {kind}, lang_pred string, score double")


def language(text: Column, net: ByteNetwork | None) -> Column:
    """The same as a struct (lang_pred, score) beside a table's other columns."""
    return computed(text, _predictor(net), "lang_pred:string,score:double")


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of all documents, by checksum of their id; never trained on."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, from a network that saw only documents not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = identify_languages(docs, fit_languages(docs, ~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
