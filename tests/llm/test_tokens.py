"""Tokens: encoding equals the public libraries, packing and stores keep every id once, counts add up."""

import base64
import os
import random
import zlib

import numpy as np
import pytest

from candlewick.llm import bpe, near_duplicates, packing, pieces, token_counts, token_store

# Made-up texts for the tests: contractions, runs of blanks, scripts without blanks, long runs, a special token's name.
TEXTS = [
    None, "", " ", "a", "don't we'll I'S 'tis", "x  \n\n  y\t", "漢字" * 300, "=" * 500, "ab" * 400, "<|endoftext|> é　²", "the cat\n" * 200,
]


@pytest.fixture(scope="module")
def texts():
    signs = ["'", "s", "ll", " ", "  ", "\n", "a", "é", "1", "!", "漢", "😀", " ", "\x1c", "the"]
    rng = random.Random(3)
    return TEXTS + ["".join(rng.choice(signs) for _ in range(rng.randint(0, 30))) for _ in range(300)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "clash", 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, run int").repartition(3)


@pytest.fixture(scope="module")
def expected(texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(pieces.tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return [x.ids for x in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def ids_of(raw) -> list[int]:
    return np.frombuffer(bytes(raw), "<u4").tolist()


def test_ids_equal_the_public_library_and_decode_to_the_text(docs, texts):
    import tiktoken

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("test", pat_str=pieces.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = bpe.decode_ids(bpe.encode_texts(docs)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert ids_of(row.ids) == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_packing_cuts_the_joined_ids_without_gaps(docs, expected):
    pieces_ = sorted(packing.pack(docs, width=64).collect(), key=lambda r: (r.sequence_id, r.offset))
    filled = {}
    found = {i: [] for i in range(len(expected))}
    for row in pieces_:
        assert row.offset == filled.get(row.sequence_id, 0) and row.length == len(ids_of(row.ids)) > 0
        filled[row.sequence_id] = row.offset + row.length
        found[row.doc_id].append((row.start, ids_of(row.ids)))
        assert row.doc_tokens == len(expected[row.doc_id]) + 1
    assert sorted(filled) == list(range(len(filled)))
    assert all(filled[s] == 64 for s in range(len(filled) - 1))
    assert all([i for _, ids in sorted(found[d]) for i in ids] == expected[d] + [0] for d in found)


def test_a_store_gives_back_all_ids_in_order_and_finds_tokens(spark, docs, expected, workdir):
    token_store.write_store(docs, f"{workdir}/store")
    rows = sorted(token_store.read_store(spark, f"{workdir}/store").collect(), key=lambda r: r.start)
    joined = [i for ids in expected for i in [*ids, 2]]
    assert [r.doc_id for r in rows] == list(range(len(expected)))
    assert [i for r in rows for i in ids_of(r.ids)] == joined
    assert all(zlib.crc32(bytes(r.ids)) == zlib.crc32(np.array(expected[r.doc_id] + [2], "<u4").tobytes()) for r in rows)
    token = expected[3][0]
    places = [r.place for r in token_store.find_token(spark, f"{workdir}/store", token).collect()]
    assert sorted(places) == [i for i, t in enumerate(joined) if t == token]


@pytest.mark.parametrize("n", [0, 1, 64, 513, 3000])
def test_wavelet_matrix_answers_like_the_plain_array(n):
    values = np.random.default_rng(n).integers(0, 40, n)
    values[::100] += 100_000  # an id of a large vocabulary
    matrix = token_store.WaveletMatrix.build(values)
    assert (matrix.ids() == values).all()
    for place in range(0, n, 17):
        assert matrix.access(place) == values[place]
    for token in (*range(41), *range(100_000, 100_041), 1 << 20):
        places = np.flatnonzero(values == token).tolist()
        assert matrix.rank(token) == len(places) and matrix.rank(token, n // 2) == sum(p < n // 2 for p in places)
        assert [matrix.select(token, k) for k in range(len(places) + 1)] == [*places, -1]


@pytest.mark.parametrize("rule", ["first", "last"])
def test_counts_by_line_add_up_to_the_document(docs, texts, expected, rule):
    rows = token_counts.tokens_by_part(docs, token_counts.lines("text"), rule).collect()
    totals = {}
    for row in rows:
        totals[row.doc_id] = totals.get(row.doc_id, 0) + row.n_tokens
        assert row.doc_tokens == len(expected[row.doc_id])
    assert totals == {i: len(ids) for i, ids in enumerate(expected)}


def test_counts_by_line_equal_a_plain_walk_over_the_tokens(spark, docs, texts, expected):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        sizes = {int(rank): len(base64.b64decode(token)) for token, rank in map(bytes.split, lines)}
    long_ = "A line of a very long text, with some words.\n" * 30_000
    found = {(r.doc_id, r.part): r.n_tokens for r in token_counts.tokens_by_part(docs, token_counts.lines("text")).collect()}
    for number, (text, ids) in enumerate(zip(texts, expected)):
        parts = (text or "").split("\n")
        ends = np.cumsum([len(part.encode()) + 1 for part in parts])
        counts, place = [0] * len(parts), 0
        for token in ids:
            counts[int(np.searchsorted(ends, place, "right"))] += 1
            place += sizes[token]
        assert [found[number, part] for part in range(len(parts))] == counts
    one = spark.createDataFrame([(1, long_)], "doc_id long, text string")
    counts = {r.n_tokens for r in token_counts.tokens_by_part(one, token_counts.lines("text")).where("n_chars > 0").collect()}
    assert len(counts) == 1


def test_a_token_over_a_boundary_follows_the_rule(spark):
    from pyspark.sql import functions as F

    docs = spark.createDataFrame([(1, "th", "e")], "doc_id long, a string, b string")
    count = lambda rule: [r.n_tokens for r in sorted(token_counts.tokens_by_part(docs, F.array("a", F.lit(None), "b"), rule).collect(), key=lambda r: r.part)]
    assert count("first") == [1, 0, 0] and count("last") == [0, 0, 1]


def test_empty_tables_give_no_rows(spark, docs, workdir):
    none = docs.limit(0)
    assert bpe.encode_texts(none).count() == packing.pack(none).count() == 0
    assert token_counts.tokens_by_part(none, token_counts.lines("text")).count() == 0
    token_store.write_store(none, f"{workdir}/empty")
    assert token_store.read_store(spark, f"{workdir}/empty").count() == 0


# Two made-up words of 1,024 letters, the second with a and b exchanged: sums of powers cannot tell them apart.
REGULAR = ["".join("ab"[(i.bit_count() + swapped) % 2] for i in range(1024)) for swapped in (0, 1)]


def test_regular_long_words_keep_their_own_ids(spark):
    from tokenizers import Tokenizer

    docs = spark.createDataFrame(list(enumerate(REGULAR)), "doc_id long, text string").coalesce(1)
    tokenizer = Tokenizer.from_file(pieces.tokenizer_path("byte_bpe_50k.json"))
    expected = [x.ids for x in tokenizer.encode_batch(REGULAR, add_special_tokens=False)]
    assert expected[0] != expected[1]
    assert {r.doc_id: ids_of(r.ids) for r in bpe.encode_texts(docs).collect()} == dict(enumerate(expected))
    assert {r.doc_id: ids_of(r.ids) for r in packing.pack(docs, width=4096).collect()} == {i: ids + [0] for i, ids in enumerate(expected)}
    counts = token_counts.tokens_by_part(docs, token_counts.lines("text")).collect()
    assert {r.doc_id: r.n_tokens for r in counts} == {i: len(ids) for i, ids in enumerate(expected)}
    assert near_duplicates.near_duplicate_classes(docs).select("class_id").distinct().count() == 2
