"""Token counts of texts and of every prefix of them.

For byte-pair encoding, the tokens of a prefix are the tokens of some shorter prefix
plus one more: the single vocabulary entry that ends there and stays apart from the token
before it. So one pass over a text, remembering the last token and the count at each
prefix, gives the exact token count of every prefix. Truncation and budget questions are
then look-ups in that table; nothing is encoded again.

The pass works on the pieces between blanks, whose tokens never cross into the next one,
and remembers the result of each piece seen before.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from tripline.llm.executors import ship_package

#: Letters, numbers and white space below U+0250, as the byte-level split pattern classes them.
LETTERS = "A-Za-zªµºÀ-ÖØ-öø-ɏ"
NUMBERS = "0-9²³¹¼-¾"
SPACES = "\t-\r \x85\xa0"
#: Texts of these characters alone are split by the pattern below; the library splits the rest.
PLAIN = re.compile("[\x00-ɏ‐-‧]*")
PIECES = re.compile(
    f" ?[{LETTERS}]+|'(?:[stmd]|re|ve|ll)| ?[{NUMBERS}]+| ?[^{SPACES}{LETTERS}{NUMBERS}]+"
    f"|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+"
)
#: A blank inside white space: there the pieces on both sides belong together.
INNER_BLANK = re.compile(r"\s \s")
SPACE_RUN = re.compile(f"[{SPACES}\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{{2,}}")
#: Pieces remembered at most, and the longest one worth remembering.
MEMORY, REMEMBERED_LENGTH = 300_000, 48


def byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves; the others take the characters from U+0100 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class Remembered(dict):
    """A dictionary that works out missing values and forgets those not used for long.

    When half of what may be remembered is new, the older half is given up.
    """

    def __init__(self, work_out, most: int = MEMORY):
        super().__init__()
        self.work_out, self.half, self.older = work_out, most // 2, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.work_out(key)
        if len(key) <= REMEMBERED_LENGTH:
            if len(self) >= self.half:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value


class PrefixCounter:
    """Exact token counts for a byte-level BPE tokenizer file of the ``tokenizers`` library."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.vocabulary = set(self.tokenizer.get_vocab(with_added_tokens=False))
        self.longest = max(map(len, self.vocabulary))
        self.alphabet = byte_alphabet()
        special = sorted((t.content for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special))) if special else re.compile("(?!)")
        self.splitter = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
        self.states = Remembered(self._state)
        self.apart = Remembered(self._stay_apart)
        self.first = Remembered(self._total)
        self.later = Remembered(lambda piece: self._total(" " + piece))

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        return [t.value for t in self.model.tokenize(pair[0] + pair[1])] == [*pair]

    def _state(self, prefix: str) -> tuple[str, int]:
        """The last token of a prefix within a word, and its token count."""
        known, vocabulary = self.states, self.vocabulary
        for start in range(len(prefix)):
            token = prefix[start:]
            if token in vocabulary:
                if not start:
                    return token, 1
                last, count = known[prefix[:start]]
                if self.apart[last, token]:
                    return token, count + 1
        raise ValueError(f"no token of the vocabulary ends the prefix {prefix!r}")

    def _word(self, word: str) -> list[int]:
        """Counts at each prefix of a word written in the byte alphabet, from the empty one on."""
        if len(word) <= REMEMBERED_LENGTH:
            return [0, *(self.states[word[:end]][1] for end in range(1, len(word) + 1))]
        last, counts = [""], [0]
        for end in range(1, len(word) + 1):
            for start in range(max(0, end - self.longest), end):
                token = word[start:end]
                if token in self.vocabulary and (not start or self.apart[last[start], token]):
                    last.append(token)
                    counts.append(counts[start] + 1)
                    break
            else:
                raise ValueError(f"no token of the vocabulary ends the prefix {word[:end]!r}")
        return counts

    def _total(self, text: str) -> int:
        """The last entry of :meth:`_piece`, from the remembered prefixes."""
        if not PLAIN.fullmatch(text):
            return self._piece(text)[-1]
        total, states = 0, self.states
        for word in PIECES.findall(text):
            if word.isascii() and word.isprintable():
                word = word.replace(" ", self.alphabet[32])
            else:
                word = "".join(map(self.alphabet.__getitem__, word.encode()))
            total += states[word][1] if len(word) <= REMEMBERED_LENGTH else self._word(word)[-1]
        return total

    def _piece(self, text: str) -> list[int]:
        """Counts at each UTF-8 byte prefix of a text without special tokens."""
        if PLAIN.fullmatch(text):
            words = ("".join(map(self.alphabet.__getitem__, w.encode())) for w in PIECES.findall(text))
        else:
            words = (w for w, _ in self.splitter.pre_tokenize_str(text))
        counts = [0]
        for word in words:
            base = counts[-1]
            inner = self._word(word)
            if word in ("'re", "'ve", "'ll"):  # cut short, it is a quote mark and a letter
                inner[2] = 2
            counts += [base + n for n in inner[1:]]
        return counts

    def count(self, text: str) -> int:
        """Tokens of the whole text, special strings in it counted as their single tokens."""
        total = 0
        parts = self.special.split(text) if self.special.search(text) else [text]
        for part in parts:
            if not part:
                continue
            if not PLAIN.fullmatch(part) or INNER_BLANK.search(part):
                total += self._total(part)
            else:
                first, *later = part.split(" ")
                total += (self.first[first] if first else 0) + sum(map(self.later.__getitem__, later))
        return total + len(parts) - 1

    def table(self, text: str) -> np.ndarray:
        """Token counts at every UTF-8 byte prefix of the text: entry n is for its first n bytes."""
        tables, base, at = [np.zeros(1, np.int32)], 0, 0
        for found in [*self.special.finditer(text), None]:
            end = found.start() if found else len(text)
            part = text[at:end]
            # The special string's own beginning is ordinary text until its last byte.
            counts = self._with_space_runs(part + (found[0][:-1] if found else ""))
            tables.append(counts[1:] + base)
            if found:
                base += int(counts[len(part.encode())]) + 1
                tables.append(np.array([base], np.int32))
                at = found.end()
        return np.concatenate(tables)

    def _with_space_runs(self, text: str) -> np.ndarray:
        counts = np.array(self._piece(text), np.int32)
        # A prefix that ends inside white space ends with one piece: all white space so far.
        for run in SPACE_RUN.finditer(text):
            at = len(text[: run.start()].encode())
            inner = self._word("".join(map(self.alphabet.__getitem__, run[0].encode())))
            counts[at : at + len(inner)] = counts[at] + np.array(inner)
        return counts


@lru_cache(maxsize=2)
def prefix_counter(path: str) -> PrefixCounter:
    """The counter of a tokenizer file, kept for the life of the worker."""
    return PrefixCounter(path)


def count_tokens(documents: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Adds ``n_bytes`` and ``n_tokens`` of each whole text; a null text counts as empty.

    Columns of those two names are replaced. ``tokenizer`` is the path of a byte-level BPE
    file, the same on every machine.
    """
    return _added(documents, tokenizer, text, prefixes=False)


def prefix_token_counts(documents: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Like :func:`count_tokens`, and adds ``prefix_tokens``: the count at every byte prefix.

    ``longest_prefix`` answers budget questions from that array.
    """
    return _added(documents, tokenizer, text, prefixes=True)


def longest_prefix(budget, prefixes: str = "prefix_tokens"):
    """Column: bytes of the longest prefix that takes at most ``budget`` tokens."""
    budget = budget if not isinstance(budget, int) else F.lit(budget)
    fits = F.transform(F.col(prefixes), lambda n, at: F.when(n <= budget, at))
    return F.array_max(fits)


def _added(documents: DataFrame, tokenizer: str, text: str, prefixes: bool) -> DataFrame:
    ship_package(documents.sparkSession)
    added = {"n_bytes": "long", "n_tokens": "long"} | ({"prefix_tokens": "array<int>"} if prefixes else {})
    kept = [c for c in documents.columns if c.lower() not in added]
    documents = documents.select(*[F.col(f"`{c}`") for c in kept])
    schema = documents.withColumns({c: F.lit(None).cast(kind) for c, kind in added.items()}).schema

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = prefix_counter(tokenizer)
        for batch in batches:
            texts = [x or "" for x in batch.column(kept.index(text)).to_pylist()]
            columns = [*batch.columns, pa.array([len(x.encode()) for x in texts], pa.int64())]
            if prefixes:
                tables = [counter.table(x) for x in texts]
                columns += [pa.array([int(x[-1]) for x in tables], pa.int64()), pa.array(tables, pa.list_(pa.int32()))]
            else:
                columns.append(pa.array([counter.count(x) for x in texts], pa.int64()))
            yield pa.RecordBatch.from_arrays(columns, [*kept, *added])

    return documents.mapInArrow(count, schema)
