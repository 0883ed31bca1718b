"""Token counts, encoders, token files, packing and exact copies against plain computations."""

import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from staylens.llm import bpe_transducer, exact_duplicates, sequence_packing, token_counts, token_files
from staylens.llm.common import tokenizer_file
from staylens.llm.id_coder import decode_block, encode_block
from staylens.session import run_path

# Made-up texts with odd characters, special strings, long words and repeats.
TEXTS = [None, "", " ", "Hello  wörld\n\tit's 12³", "<|endoftext|>x <s> ▁a", "日本語 ÀΣ é́ 😀", "x" * 3000,
         "the cat sat on the mat " * 400, "the cat  sat", "thecat\tsat", "a\x1cb\x85c"]
SCHEMA = "doc_id long, text string, n_chars long, ids string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, 0, "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + rows[3:4], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    return {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(TEXTS)}


def test_prefix_counts_equal_those_of_the_library(docs):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    rows = token_counts.prefix_token_counts(docs, tokenizer_file("piece_bpe_32k.model"), budget=50).collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        assert row.n_tokens == len(model.encode(text)) and row.n_bytes == len(text.encode())
        for end in range(min(len(text), 60) + 1):
            assert token_counts.count_at(row.prefix_steps, end) == len(model.encode(text[:end]))
        assert len(model.encode(text[:row.budget_chars])) <= 50
        if row.budget_chars < len(text):
            assert len(model.encode(text[:row.budget_chars + 1])) > 50


def test_transducer_equals_the_library(docs, library):
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    for row in bpe_transducer.encode_texts(docs, tokenizer_file("word_bpe_49k.json")).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == library[row.doc_id]
        assert row.decoded == tokenizer.decode(library[row.doc_id], skip_special_tokens=False)
    transducer = bpe_transducer.WordTransducer(tokenizer_file("word_bpe_49k.json"))
    word = "".join(np.random.default_rng(1).choice(list("aeinrst"), 5000))
    parts = [word[i:i + 7].encode() for i in range(0, len(word), 7)]
    assert list(transducer.encode_word(parts)) == list(transducer.encode_word([word.encode()]))


def test_decoder_takes_ids_as_they_arrive(library):
    transducer = bpe_transducer.WordTransducer(tokenizer_file("word_bpe_49k.json"))
    for ids in library.values():
        decoder = transducer.decoder()
        one_by_one = "".join(decoder.feed([i]) for i in ids) + decoder.feed([], last=True)
        assert one_by_one == transducer.decoder().feed(ids, last=True)


@pytest.mark.parametrize("ids", [[], [5], [7] * 600, np.random.default_rng(0).integers(0, 2**32, 3000),
                                 np.random.default_rng(0).zipf(1.3, 40_000) % 49_408])
def test_blocks_round_trip_and_notice_damage(ids):
    ids = np.array(ids, np.uint32)
    data = encode_block(ids)
    assert np.array_equal(decode_block(data), ids)
    with pytest.raises(ValueError):
        decode_block(data[:-5] + bytes([data[-5] ^ 1]) + data[-4:])


def test_token_files_hold_all_ids_in_order(spark, docs, library):
    path = run_path(spark, "test_token_files")
    token_files.write_token_files(docs, path, tokenizer_file("word_bpe_49k.json"), block_ids=100)
    rows = token_files.read_token_files(spark, path).orderBy("start").collect()
    assert [r.doc_id for r in rows] == sorted([*range(len(TEXTS)), 3])
    start = 0
    for row in rows:
        assert row.start == start and np.frombuffer(row.ids, "<u4").tolist() == library[row.doc_id] + [1]
        start += len(row.ids) // 4


def test_packing_places_every_piece_once(docs, library):
    rows = sequence_packing.pack_sequences(docs, tokenizer_file("word_bpe_49k.json"), capacity=64).collect()
    assert sum(r.length for r in rows) == sum(len(x) + 1 for x in [*library.values(), library[3]])
    fills = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == fills.get(row.sequence_id, 0)
        fills[row.sequence_id] = row.offset + row.length
        ids = (library[row.doc_id] + [1])[row.start:row.start + row.length]
        assert row.start == 64 * row.piece and zlib.crc32(np.array(ids, "<u4").tobytes()) == row.ids_crc32
    assert max(fills.values()) <= 64


def test_local_search_saves_a_sequence():
    sizes = np.array([6, 5, 5, 4, 4, 3, 3])  # best fit needs 4 sequences of 10, 3 are enough
    where, _ = sequence_packing.pack(sizes, 10)
    assert len(set(where)) == 3 and np.bincount(where, weights=sizes).max() <= 10


def test_local_search_pairs_up_sizes_near_a_third():
    sizes = np.random.default_rng(0).integers(1200, 1500, 600)
    where, offset = sequence_packing.pack(sizes, 4096)
    fills = np.bincount(where, weights=sizes)
    assert fills.max() <= 4096 and (offset == 0).sum() == (fills > 0).sum()
    # Best fit alone leaves many sequences with two pieces.
    assert (fills > 0).sum() < 0.95 * len(set(sequence_packing._best_fit(sizes, 4096)))


def test_packing_few_and_equal_pieces():
    for sizes, fewest in (([], 0), ([10], 1), ([5] * 7, 4), ([6] * 5, 5), ([1] * 95, 10)):
        assert len(set(sequence_packing.pack(np.array(sizes, int), 10)[0])) == fewest


def test_exact_groups_for_every_block_size(docs):
    key = lambda t: re.sub(r"[ \t\n\v\f\r]", "", t or "")
    for block in (4, 16_384):
        rows = exact_duplicates.exact_groups(docs, block_bytes=block).collect()
        assert len(rows) == len(TEXTS) + 1 and sum(r.kept for r in rows) == len({key(t) for t in TEXTS})
        for row in rows:
            same = [i for i in [*range(len(TEXTS)), 3] if key(TEXTS[i]) == key(TEXTS[row.doc_id])]
            assert row.group_size == len(same)
            assert row.keep_id == min(same, key=lambda i: (-len(TEXTS[i] or ""), i))


def test_empty_tables(spark):
    empty, words = spark.createDataFrame([], SCHEMA), tokenizer_file("word_bpe_49k.json")
    path = run_path(spark, "test_token_files")
    token_files.write_token_files(empty, path, words)
    assert token_files.read_token_files(spark, path).isEmpty()
    assert sequence_packing.pack_sequences(empty, words).isEmpty()
    assert exact_duplicates.exact_groups(empty).isEmpty()
    assert bpe_transducer.text_digests(empty, words).isEmpty()
    assert token_counts.prefix_token_counts(empty, tokenizer_file("piece_bpe_32k.model"), budget=9).isEmpty()
