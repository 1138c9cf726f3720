"""Scoring texts with a language model learned from the corpus itself.

The model is a context tree over bytes (see :mod:`tripline.llm.context_trees`). Beside it
stands a plain one that knows only how frequent each word is, to compare with.

Texts are dealt into blocks by a hash of their ids. A block lists its different runs of bytes
and its different words, which are far fewer than all; these are counted over the whole
corpus, looked up in the model and sent back to the block, where its texts are scored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.llm.components import stored
from tripline.llm.context_trees import DEPTH, Mixture, mix_depths, runs_of
from tripline.llm.executors import ship_package

#: Bytes of text in a block, on average.
BLOCK_BYTES = 24 << 20
#: Bytes of which the runs are listed at a time.
LISTED_BYTES = 2 << 20
#: Different runs in a group of contexts, on average.
GROUP_RUNS = 1 << 20
#: Contexts of fewer bytes are mixed on the driver. They have at most 2**24 runs in any corpus,
#: and so has each group of longer ones, which share their last bytes.
SHARED_BYTES = 3
END = b"\n"


def words_of_text(text: str | None) -> list[bytes]:
    """Words between white space, A to Z made lower-case."""
    return (text or "").encode().lower().split()


def _joined(words: list[bytes]) -> np.ndarray:
    """The text as the model sees it: words, single blanks, an end, and as many ends before it as a context has bytes."""
    return np.frombuffer(END * DEPTH + b" ".join(words) + END, np.uint8)


class Listed:
    """The different runs of some texts, and how often those to learn from hold each."""

    def __init__(self) -> None:
        self.waiting: list[np.ndarray] = []
        self.size = 0
        self.counted: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, runs: np.ndarray, learned: bool) -> None:
        # Runs have 48 bits, so the lowest one can tell whether they count.
        self.waiting.append(runs << 1 | int(learned))
        self.size += len(runs)
        if self.size >= LISTED_BYTES:
            self._count()
            if sum(len(runs) for runs, _ in self.counted) >= 4 * LISTED_BYTES:
                self.counted = [self.all()]

    def _count(self) -> None:
        marked = np.sort(np.concatenate([*self.waiting, np.zeros(0, np.int64)]))
        first = np.flatnonzero(np.diff(marked >> 1, prepend=-1))
        self.counted.append((marked[first] >> 1, np.add.reduceat(marked & 1, first) if len(first) else first))
        self.waiting, self.size = [], 0

    def all(self) -> tuple[np.ndarray, np.ndarray]:
        self._count()
        runs, at = np.unique(np.concatenate([runs for runs, _ in self.counted]), return_inverse=True)
        return runs, np.bincount(at, np.concatenate([n for _, n in self.counted]), len(runs)).astype(np.int64)


def _listed(block: pa.Table) -> pa.Table:
    """A block's different runs and words, and how often they occur in texts to learn from."""
    listed, known, asked = Listed(), Counter(), set()
    for text, held_out in zip(block["text"], block["held_out"].to_pylist()):
        words = words_of_text(text.as_py())
        data = _joined(words)
        (asked if held_out else known).update([*words, b""])
        for at in range(0, len(data) - DEPTH, LISTED_BYTES):
            listed.add(runs_of(data[at : at + LISTED_BYTES + DEPTH]), not held_out)
    runs, counts = listed.all()
    words = [*known, *asked.difference(known)]
    n, total = len(runs), len(runs) + len(words)
    return pa.table(
        [
            pa.array(np.full(total, block["block"][0].as_py()), pa.int32()),
            pa.concat_arrays([pa.array(runs), pa.nulls(len(words), pa.int64())]),
            pa.concat_arrays([pa.nulls(n, pa.binary()), pa.array(words, pa.binary())]),
            pa.array(np.concatenate([counts, [known[w] for w in words]]).astype(np.int64)),
        ],
        ["block", "run", "word", "n"],
    )


def _spread(numbers: np.ndarray, table: int, shift: np.uint64) -> np.ndarray:
    """Places of numbers in a table, from the highest bits of a product; each table has its own."""
    odd = np.uint64((0x9E3779B97F4A7C15 + 2 * 0x632BE59BD9B4E019 * table) % (1 << 64))
    return (numbers.astype(np.uint64) * odd >> shift).astype(np.int64)


class Lookup:
    """Values by whole number, found for whole arrays at a time.

    Numbers are spread over a table with room for at least twice as many, small enough to stay
    near the processor. Those that find their place taken go to a further table.
    """

    def __init__(self, numbers: np.ndarray, values: np.ndarray):
        self.tables = []
        while len(numbers):
            shift = np.uint64(63 - len(numbers).bit_length())
            places = _spread(numbers, len(self.tables), shift)
            held, found = np.full(1 << (64 - int(shift)), -1), np.zeros(1 << (64 - int(shift)), np.float32)
            held[places] = numbers
            first = held[places] == numbers
            found[places[first]] = values[first]
            self.tables.append((shift, held, found))
            numbers, values = numbers[~first], values[~first]

    def total(self, numbers: np.ndarray) -> float:
        """Sum of the values of numbers that are all known."""
        total = 0.0
        for k, (shift, held, found) in enumerate(self.tables):
            places = _spread(numbers, k, shift)
            first = held[places] == numbers
            total += found[places[first]].sum(dtype=float)
            numbers = numbers[~first]
            if not len(numbers):
                break
        return total


def _group(groups: int) -> Column:
    """Groups of runs that share the last bytes of their contexts."""
    return F.pmod(F.xxhash64(F.shiftright("run", 8 * (DEPTH + 1 - SHARED_BYTES))), F.lit(groups)).cast("int")


def _long_contexts(group: pa.Table) -> tuple[np.ndarray, np.ndarray, Mixture]:
    runs, counts = group["run"].to_numpy(), group["n"].to_numpy()
    order = np.argsort(runs)
    runs = runs[order]
    return runs, order, mix_depths(runs, counts[order].astype(float), DEPTH - SHARED_BYTES + 1)


def _sums_of_group(group: pa.Table) -> pa.Table:
    """What a group's long contexts add up to in the short ones.

    A row has a place: a short context and, in the last byte, the predicted byte (with
    ``asked``) or a node by its number from 1, its bits after a leading 1.
    """
    mixed = _long_contexts(group)[2]
    places, sums = [mixed.keys], [np.zeros(len(mixed.keys))]
    for bit, found in enumerate(mixed.sums):
        node = np.unique(mixed.keys >> (8 - bit))
        places.append(node >> bit << 8 | 1 << bit | node & ((1 << bit) - 1))
        sums.append(found)
    nodes = sum(map(len, sums)) - len(mixed.keys)
    return pa.table(
        [np.concatenate(places), np.repeat([1, 0], [len(mixed.keys), nodes]), np.concatenate([mixed.counts, np.zeros(nodes)]), np.concatenate(sums)],
        ["place", "asked", "n", "sum"],
    )


def short_contexts(places: pa.Table) -> Mixture:
    """Mixes the contexts of fewer than SHARED_BYTES bytes, given what longer ones add up to."""
    places = places.sort_by("place")
    place, asked = places["place"].to_numpy(), places["asked"].to_numpy() > 0
    keys, sums = place[asked], []
    for bit in range(8):
        node = np.unique(keys >> (8 - bit))
        at = np.searchsorted(place, node >> bit << 8 | 1 << bit | node & ((1 << bit) - 1))
        sums.append(places["sum"].to_numpy()[at])
    return mix_depths(keys, places["n"].to_numpy()[asked], SHARED_BYTES, sums)._replace(keys=keys)


def run_scores(runs: DataFrame) -> DataFrame:
    """The logarithm (base 10) of each run's last byte's probability after the bytes before it.

    Takes ``run``, each once, and ``n``, how often it occurs in the texts to learn from.
    """
    spark = runs.sparkSession
    groups = max(8, runs.count() // GROUP_RUNS)
    grouped = runs.groupBy(_group(groups).alias("group"))
    sums = grouped.applyInArrow(_sums_of_group, "place long, asked long, n double, sum double")
    places = sums.groupBy("place").agg(F.max("asked").alias("asked"), F.sum("n").alias("n"), F.sum("sum").alias("sum"))
    top = short_contexts(places.toArrow())
    shared = spark.sparkContext.broadcast((top.keys, top.taken, top.left))

    def score(group: pa.Table) -> pa.Table:
        runs, _, deep = _long_contexts(group)
        keys, taken, left = shared.value
        at = np.searchsorted(keys, runs >> 8 * (DEPTH + 2 - SHARED_BYTES) << 8 | runs & 255)
        return pa.table([runs, np.log10(taken[:, at] + left[:, at] * deep.taken).sum(axis=0)], ["run", "score"])

    return grouped.applyInArrow(score, "run long, score double")


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per block and batch, with lists of the other two columns' values."""
    for batch in batches:
        table = pa.Table.from_batches([batch])
        names = table.column_names[1:]
        packed = table.group_by("block", use_threads=False).aggregate([(name, "list") for name in names])
        lists = [packed[f"{name}_list"].combine_chunks() for name in names]
        yield pa.RecordBatch.from_arrays([packed["block"].combine_chunks(), *lists], ["block", *(f"{name}s" for name in names)])


def score_texts(documents: DataFrame, held_out: Column) -> DataFrame:
    """Scores every whole text with models learned from those that aren't ``held_out``.

    Takes ``doc_id`` and ``text``; ``held_out`` is a condition on ``doc_id``. A text's tokens are
    its words between white space, A to Z made lower-case, and an end. Returns a row per row:
    ``doc_id``; ``held_out``; ``n_tokens``; ``n_known``, tokens that the texts to learn from have
    too; ``train_tokens``, all tokens of those; ``base_score`` and ``score``, the logarithms (base
    10) of the tokens' probability by word frequency and by the context tree; and
    ``bits_per_byte``, the tree's code length.

    A null text is an empty one, with an end alone. A null ``held_out`` counts as true, so a row
    without an id isn't learned from. Repeated rows are learned from as often. With nothing to
    learn from, all bytes are equally likely.
    """
    ship_package(documents.sparkSession)
    text_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-text_bytes // BLOCK_BYTES) or 1
    of_block = F.pmod(F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))), F.lit(blocks)).cast("int")
    texts = documents.select("doc_id", "text", F.coalesce(held_out, F.lit(True)).alias("held_out"), of_block.alias("block"))

    listed = stored(texts.groupBy("block").applyInArrow(_listed, "block int, run long, word binary, n long"), "runs-and-words")
    runs, words = listed.where("run is not null"), listed.where("run is null")
    run_counts = stored(runs.groupBy("run").agg(F.sum("n").alias("n")), "runs")
    word_counts = stored(words.groupBy("word").agg(F.sum("n").alias("n")), "words")
    tokens, different = word_counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.when(F.col("n") > 0, 1))).first()
    found_runs = runs.select("block", "run").join(run_scores(run_counts), "run")
    found_words = words.select("block", "word").join(word_counts, "word")
    # Packed, so that a block gets few rows: those of one batch side by side.
    found = found_runs.select("block", "run", F.col("score").cast("float")).mapInArrow(_packed, "block int, runs array<bigint>, scores array<float>")
    nothing = lambda name, of: F.lit(None).cast(f"array<{of}>").alias(name)
    found = found.select("*", nothing("words", "binary"), nothing("counts", "bigint")).union(
        found_words.select("block", "word", F.col("n").alias("count"))
        .mapInArrow(_packed, "block int, words array<binary>, counts array<bigint>")
        .select("block", nothing("runs", "bigint"), nothing("scores", "float"), "words", "counts")
    )

    def score(block: pa.Table, found: pa.Table) -> pa.Table:
        flat = lambda name: found[name].combine_chunks().flatten()
        known_runs = Lookup(flat("runs").to_numpy(), flat("scores").to_numpy())
        count = dict(zip(flat("words").to_pylist(), flat("counts").to_pylist()))
        rows = []
        for text in block["text"]:
            tokens_of = words_of_text(text.as_py())
            data = _joined(tokens_of)
            seen = np.fromiter(map(count.__getitem__, (*tokens_of, b"")), float, len(tokens_of) + 1)
            base = np.log10((seen + 0.1) / (tokens + 0.1 * (different + 1))).sum()
            total = sum(known_runs.total(runs_of(data[at : at + LISTED_BYTES + DEPTH])) for at in range(0, len(data) - DEPTH, LISTED_BYTES))
            rows.append((len(seen), int((seen > 0).sum()), tokens, base, total, -total / np.log10(2) / (len(data) - DEPTH)))
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 3 + [pa.float64()] * 3)]
        names = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"]
        return pa.table([block["doc_id"], block["held_out"], *columns], names)

    id_type = texts.schema["doc_id"].dataType.simpleString()
    counts, scores = "n_tokens long, n_known long, train_tokens long", "base_score double, score double, bits_per_byte double"
    return texts.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(score, f"doc_id {id_type}, held_out boolean, {counts}, {scores}")
