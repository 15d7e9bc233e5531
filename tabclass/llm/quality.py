"""Quality scores from a small convolutional network over a text's bytes.

Filters slide over all bytes.  Each chunk of positions keeps its strongest response to
every filter; neighbouring chunks share the bytes that a filter spans across their
border.  The chunks' responses are averaged and weighed into one probability.  A filter
is a table from byte and place to a number, so it is applied by lookups.

The network is trained on a bounded, seeded sample of labelled texts and then scores
every whole text.

Defined results: a null or empty text is scored as a chunk without bytes; repeated rows are
scored each; without labels of both kinds every score is the share of good labels (0.5
without any); an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabclass.llm.common import read_documents, text_of
from tabclass.llm.words import slices
from tabclass.session import table_path

#: Bytes that a filter spans, filters, and positions of a chunk.
SPAN, FILTERS, CHUNK = 5, 16, 256
#: Labelled texts to train on, and the bytes of the longest: bounds what the driver holds.
TRAIN_TEXTS, TRAIN_BYTES = 3_000, 16_384
#: A text is predicted good from this score on.
GOOD = 0.3


@dataclass
class ByteNet:
    """``tables``: span x 256 x filters; then the filters' bias, their weights and the final bias."""

    tables: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray


def chunked_bytes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Texts laid out in whole chunks, zeros after each text, and the number of chunks of each."""
    chunks = np.array([-(-(len(t) + SPAN - 1) // CHUNK) for t in texts], dtype=np.int64)
    out = np.zeros(int(chunks.sum()) * CHUNK + SPAN - 1, np.uint8)
    for text, start in zip(texts, (np.cumsum(chunks) - chunks) * CHUNK):
        out[start:start + len(text)] = np.frombuffer(text, np.uint8)
    return out, chunks


def responses(net: ByteNet, data: np.ndarray) -> np.ndarray:
    """Filter responses at every position: chunks x CHUNK x filters."""
    n, at = len(data) - SPAN + 1, data.astype(np.intp)
    total = net.tables[0].take(at[:n], axis=0)
    for place in range(1, SPAN):
        total += net.tables[place].take(at[place:place + n], axis=0)
    return total.reshape(-1, CHUNK, net.bias.size)


def score_texts(net: ByteNet, texts: list[bytes]) -> np.ndarray:
    """Probability of each text to be good."""
    data, chunks = chunked_bytes(texts)
    step = 128 * CHUNK
    strongest = [responses(net, data[a:a + step + SPAN - 1]).max(axis=1) for a in range(0, len(data) - SPAN + 1, step)]
    active = np.maximum(np.concatenate(strongest) + net.bias, 0)
    mean = np.add.reduceat(active, np.cumsum(chunks) - chunks, axis=0) / chunks[:, None]
    return 1 / (1 + np.exp(-(mean @ net.weights + net.offset[0]).astype(np.float64)))


def train(texts: list[bytes], good: list[int], epochs: int = 12, batch: int = 64, chunks_each: int = 8,
          rate: float = 0.02, seed: int = 1) -> ByteNet:
    """Fit a network by Adam; an epoch sees up to ``chunks_each`` random chunks of every text."""
    draw, label = np.random.default_rng(seed), np.array(good, dtype=np.float32)
    share = float(label.mean()) if len(label) else 0.5
    net = ByteNet(draw.normal(0, 0.1, (SPAN, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
                  draw.normal(0, 0.3, FILTERS).astype(np.float32), np.zeros(1, np.float32))
    if share in (0.0, 1.0) or not len(label):
        net.weights[:] = 0
        share = min(max(share, 0.01), 0.99)
        net.offset[0] = np.log(share / (1 - share))
        return net
    laid_out = [chunked_bytes([t])[0] for t in texts]
    params = [net.tables, net.bias, net.weights, net.offset]
    first, second, steps = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    for epoch in range(epochs):
        order = draw.permutation(len(texts))
        for start in range(0, len(order), batch):
            rows = order[start:start + batch]
            picked, owner = [], []
            for i, row in enumerate(rows):
                n = (len(laid_out[row]) - SPAN + 1) // CHUNK
                for c in draw.permutation(n)[:chunks_each]:
                    picked.append(laid_out[row][c * CHUNK:(c + 1) * CHUNK + SPAN - 1])
                    owner.append(i)
            grads = _gradients(net, np.stack(picked), np.array(owner), label[rows])
            steps += 1
            pace = rate * (1 - epoch / epochs) * np.sqrt(1 - 0.999**steps) / (1 - 0.9**steps)
            for p, g, m, v in zip(params, grads, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= pace * m / (np.sqrt(v) + 1e-8)
    return net


def _gradients(net: ByteNet, data: np.ndarray, owner: np.ndarray, label: np.ndarray) -> list[np.ndarray]:
    """Gradients of the log loss; data: chunks x (CHUNK + SPAN - 1) bytes, grouped by ``owner``."""
    total = sum(net.tables[p].take(data[:, p:p + CHUNK].astype(np.intp), axis=0) for p in range(SPAN))
    top = total.argmax(axis=1)
    raw = np.take_along_axis(total, top[:, None], axis=1)[:, 0] + net.bias
    active, count = np.maximum(raw, 0), np.bincount(owner, minlength=len(label)).astype(np.float32)
    mean = np.add.reduceat(active, np.cumsum(count).astype(int) - count.astype(int), axis=0) / count[:, None]
    error = (1 / (1 + np.exp(-(mean @ net.weights + net.offset[0]))) - label) / len(label)
    back = (error / count)[owner, None] * net.weights * (raw > 0)
    tables = np.zeros_like(net.tables)
    chunk, column = np.arange(len(data))[:, None], np.arange(net.bias.size)
    for place in range(SPAN):
        np.add.at(tables[place], (data[chunk, top + place], column), back)
    return [tables, back.sum(axis=0), mean.T @ error, np.array([error.sum()], np.float32)]


def held_out(doc_id: Column) -> Column:
    """True for a fifth of the ids, whose labels are never learned."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def fit_quality(docs: DataFrame, labels: DataFrame) -> ByteNet:
    """Train on the texts of a seeded sample of the labels that are not held out."""
    drawn = (labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "quality")
             .orderBy(F.xxhash64("doc_id", F.lit(7)), "doc_id", "quality").limit(TRAIN_TEXTS))
    # At most TRAIN_TEXTS ids are drawn, which bounds the broadcast.
    sample = sorted(docs.select("doc_id", text_of(docs).cast("binary").alias("text")).where(F.length("text") <= TRAIN_BYTES)
                    .join(F.broadcast(drawn), "doc_id").collect())
    return train([bytes(r["text"]) for r in sample], [r["quality"] for r in sample])


def score_quality(docs: DataFrame, net: ByteNet, *carry: str) -> DataFrame:
    """The ``carry`` columns of ``docs`` as structs ``doc`` beside their ``score``."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text"):
                found = score_texts(net, piece["text"].to_pylist())
                yield pa.RecordBatch.from_arrays([piece["doc"], pa.array(found)], ["doc", "score"])

    rows = docs.select(F.struct(*carry).alias("doc"), text_of(docs).cast("binary").alias("text"))
    return rows.mapInArrow(score, T.StructType([rows.schema["doc"], T.StructField("score", T.DoubleType())]))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows predicted to be of low quality; columns unchanged."""
    return score_quality(docs, fit_quality(docs, labels), "*").where(F.col("score") >= GOOD).select("doc.*")


def read_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "labels"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the probability that its text is good."""
    docs = read_documents(spark, tables_dir)
    net = fit_quality(docs, read_labels(spark, tables_dir))
    return score_quality(docs, net, "doc_id").select(
        "doc.doc_id", held_out(F.col("doc.doc_id")).alias("held_out"), "score",
        (F.col("score") >= GOOD).cast("int").alias("predicted"))
