import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tripline.llm.executors import tokenizer_path
from tripline.llm.packing import fill, pack_documents, Piece
from tripline.llm.token_prefixes import PrefixCounter, count_tokens, longest_prefix, prefix_token_counts

BYTES, WORDS = "byte_bpe_50k.json", "word_bpe_49k.json"
#: Made-up fragments that split in awkward ways when they meet.
FRAGMENTS = ["a", "the", " ", "  ", "\n", "\t", "'", "'s", "'ll", "é", "ß", "日本", "😀", "1", "23", "!!", "<|endoftext|>",
             "<|end", "—", "\xa0", "Hello", "\r\n", " Ünd", "\x1c", "́", "²", "İ", "Σ"]


def random_texts(n, seed):
    draw = random.Random(seed)
    return ["".join(draw.choice(FRAGMENTS) for _ in range(draw.randint(0, 9))) for _ in range(n)]


def test_prefix_counts_are_those_of_the_library():
    counter, library = PrefixCounter(tokenizer_path(BYTES)), Tokenizer.from_file(tokenizer_path(BYTES))
    tokens = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    for text in random_texts(400, 1):
        table = counter.table(text)
        assert counter.count(text) == table[-1] == tokens(text)
        for end in range(len(text)):
            assert table[len(text[:end].encode())] == tokens(text[:end]), (text, end)


def test_budget_questions_need_no_tokenizer(spark):
    rows = [(1, "one two three four five"), (2, None), (3, "")]
    counted = prefix_token_counts(spark.createDataFrame(rows, "doc_id long, text string"), tokenizer_path(BYTES))
    found = {r["doc_id"]: r for r in counted.withColumn("fits", longest_prefix(3)).collect()}
    assert found[1]["fits"] == len("one two three") and found[1]["n_tokens"] == 5
    assert found[2]["n_tokens"] == found[3]["fits"] == 0


def test_own_columns_of_the_same_name_are_replaced(spark):
    rows = spark.createDataFrame([("x y", 99, 1)], "text string, n_tokens int, other int")
    assert count_tokens(rows, tokenizer_path(BYTES)).collect() == [("x y", 1, 3, 2)]


@pytest.mark.parametrize("length", [16, 2048])
def test_packed_pieces_hold_every_token_once(spark, length):
    texts = [*random_texts(60, 2), "word " * 5000, None, "", "same text", "same text"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    library = Tokenizer.from_file(tokenizer_path(WORDS))
    ids = {k: np.array([*library.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for k, t in enumerate(texts)}
    pieces = pack_documents(rows, tokenizer_path(WORDS), length=length).toPandas()
    assert pieces["length"].sum() == sum(map(len, ids.values()))
    for p in pieces.itertuples():
        assert bytes(p.tokens) == ids[p.doc_id][p.start : p.start + p.length].tobytes()
        assert p.doc_tokens == len(ids[p.doc_id])
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        total = sequence["length"].sum()
        assert (sequence["length"].cumsum() - sequence["length"] == sequence["offset"]).all()
        assert total == length or total < length and total & (total - 1) == 0


def test_long_documents_are_spread_over_sequences():
    piece = lambda k, n: Piece(k, 0, n, memoryview(bytes(4 * n)))
    filled, left = fill([piece(k, n) for k, n in enumerate([60, 60, 20, 20, 20, 20])], [100, 100], 0.1)
    assert not left and [sorted(p.length for p in s) for s in filled] == [[20, 20, 60]] * 2


def test_an_empty_table_has_no_pieces(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(none, tokenizer_path(WORDS)).count() == count_tokens(none, tokenizer_path(BYTES)).count() == 0
