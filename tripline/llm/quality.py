"""Text quality by compression: which labelled texts does a text resemble?

Zstandard dictionaries are built from good and from bad labelled texts. A text is compressed
with each, in pieces short enough that the dictionary matters more than the
text's own repetition. The difference of the two sizes, divided by the text's length, is
turned into the probability of a good label by a logistic curve.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.llm.components import stored
from tripline.llm.executors import ship_package

PIECE_BYTES = 512
DICTIONARY_BYTES = 32_768
#: Labelled texts of each class that a model is fitted on at most.
CLASS_TEXTS = 3000
#: Pieces of each class that dictionaries are made of at most, drawn from all its texts' pieces.
CLASS_PIECES = 24_000
LEVEL = 3


class QualityModel(NamedTuple):
    """Pairs of dictionaries, of bad and of good texts, and the curve's slope and offset."""

    pairs: tuple[tuple[bytes, bytes], ...]
    slope: float = 1.0
    offset: float = 0.0


def pieces(text: str) -> list[bytes]:
    data = text.encode()
    return [data[at : at + PIECE_BYTES] for at in range(0, len(data), PIECE_BYTES)]


@lru_cache(maxsize=4)
def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False, write_dict_id=False)


def size_difference(model: QualityModel, text: str) -> float:
    """Compressed bytes with a bad dictionary less those with the good one, per byte of text, on average."""
    parts, total = pieces(text), 0
    for pair in model.pairs:
        bad, good = (compressor(dictionary).compress for dictionary in pair)
        total += sum(len(bad(p)) - len(good(p)) for p in parts)
    return total / max(1, sum(map(len, parts))) / len(model.pairs)


def logistic_curve(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the curve of best likelihood, held back a little from extremes."""
    scale = float(np.std(x)) or 1.0
    rows = np.stack([x / scale, np.ones(len(x))], axis=1)
    found = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ found, -30, 30)))
        slope = rows.T @ (weight * (y - p)) - 1e-3 * found
        curve = (rows * (weight * p * (1 - p))[:, None]).T @ rows + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        found += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return float(found[0] / scale), float(found[1])


def _dictionary(samples: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too few texts to find what they share: use them as they are
        return b"".join(samples)[-DICTIONARY_BYTES:] or b"\n" * 8


def fit_quality(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Fits the model on a bounded sample of labelled texts.

    ``documents`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``quality`` (1
    good, 0 bad; other values and nulls are skipped). At most CLASS_TEXTS texts of each
    class are used, chosen by a hash of their ids, and at most CLASS_PIECES pieces of these, drawn
    by a hash from all of them. Each half of the texts has its dictionaries. The curve is fitted
    on both halves, each measured with the other's, and weighs the classes by their shares of
    all labels.
    """
    ship_package(documents.sparkSession)
    known = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
    counts = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    chosen = [known.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(CLASS_TEXTS) for q in (0, 1)]
    half = F.pmod(F.xxhash64(F.lit("half"), "doc_id"), F.lit(2)).cast("int").alias("half")
    # At most 2 * CLASS_TEXTS small rows are broadcast.
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    sample = stored(sample.select(half, "quality", F.coalesce("text", F.lit("")).alias("text")), "labelled")

    def all_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [pieces(text) for text in batch.column("text").to_pylist()]
            row = pa.array(np.repeat(np.arange(len(parts)), [len(p) for p in parts]))
            piece = pa.array([p for own in parts for p in own], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("half").take(row), batch.column("quality").take(row), piece], ["half", "quality", "piece"])

    shown = stored(sample.mapInArrow(all_pieces, "half int, quality int, piece binary"), "pieces")
    drawn = [shown.where(F.col("quality") == q).orderBy(F.xxhash64("piece"), "half").limit(CLASS_PIECES) for q in (0, 1)]
    shown = drawn[0].union(drawn[1]).collect()
    shown = sorted((r["half"], r["quality"], bytes(r["piece"])) for r in shown)
    pairs = tuple(tuple(_dictionary([p for h, q, p in shown if (h, q) == (half, quality)]) for quality in (0, 1)) for half in (0, 1))
    measured = pd.concat(
        _with_measure(sample.where(F.col("half") == 1 - k), "difference", partial(size_difference, QualityModel((pair,)))).select("difference", "quality").toPandas()
        for k, pair in enumerate(pairs)
    )
    model = QualityModel(pairs)
    if measured["quality"].nunique() < 2:
        return model
    weight = measured["quality"].map(counts) / measured["quality"].map(measured["quality"].value_counts())
    slope, offset = logistic_curve(measured["difference"].to_numpy(), measured["quality"].to_numpy(float), (weight / weight.mean()).to_numpy())
    return model._replace(slope=slope, offset=offset)


def _with_measure(documents: DataFrame, name: str, measure: Callable[[str], float]) -> DataFrame:
    """Adds what ``measure`` says of each ``text``; a column of that name is replaced."""
    kept = [c for c in documents.columns if c.lower() != name.lower()]
    rows = documents.select(*[F.col(f"`{c}`") for c in kept])
    at = kept.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([measure(x or "") for x in batch.column(at).to_pylist()], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*kept, name])

    return rows.mapInArrow(run, rows.withColumn(name, F.lit(0.0)).schema)


def score_quality(documents: DataFrame, model: QualityModel, name: str = "score") -> DataFrame:
    """Adds the probability, from 0 to 1, that each whole ``text`` is a good one.

    A column of that name is replaced. Null and empty texts have the score of a text that
    resembles both classes alike.
    """
    ship_package(documents.sparkSession)

    def score(text: str) -> float:
        at = model.slope * size_difference(model, text) + model.offset
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, at))))

    return _with_measure(documents, name, score)
