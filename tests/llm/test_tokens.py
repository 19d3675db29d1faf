"""Packing, token shards and flat token files against the tokenizer itself."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from reelrank.llm.packing import pack_pieces, plan_slots, token_pieces
from reelrank.llm.token_counts import document_token_counts
from reelrank.llm.token_ids import WordEncoder, vocabulary_file
from reelrank.llm.token_store import WaveletMatrix, count_token, read_token_shards, write_token_shards
from reelrank.sources.workspace import fresh_dir, materialise

# Made-up texts with the white space, control strings and lengths that are easy to get wrong.
ODD_TEXTS = [
    None,
    "",
    " ",
    "a",
    "  two  spaces   three ",
    "line \n \n end \n ",
    "x\n <|endoftext|> y",
    "tab\t tab\n\n  word",
    "é\u00a0 ü\u3000 漢字 🙂  🙂",
    "# ! # ! it's we'll",
    "long word " * 3000,
    "a",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(vocabulary_file())


def test_words_have_the_ids_of_the_whole_text(tokenizer):
    rng = random.Random(3)
    texts = [t or "" for t in ODD_TEXTS]
    texts += ["".join(rng.choice(["a", "B", " ", " ", "\n", "\t", ".", "7", "é", "'s"]) for _ in range(30)) for _ in range(3000)]
    encoder = WordEncoder(vocabulary_file(), max_words=500)
    for start in range(0, len(texts), 100):
        block = texts[start : start + 100]
        for text, ids in zip(block, encoder.encode(block)):
            assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_packed_sequences_are_gapless_and_hold_every_token(spark, documents, stored, tokenizer):
    rows = list(enumerate(ODD_TEXTS)) + [(100 + r.doc_id, r.text) for r in stored("documents").limit(80).collect()] + [(None, "no id"), (3, "a")]
    packed = pack_pieces(materialise(token_pieces(documents(rows), vocabulary_file(), 256), "test"), 256).collect()
    sequences, texts = defaultdict(list), defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
        texts[r.doc_id].append((r.piece, r.start, bytes(r.ids)))
        assert r.length * 4 == len(r.ids) and r.length <= 256
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
    for doc_id, text in rows:
        if doc_id != 3:
            ids = b"".join(piece[2] for piece in sorted(texts[doc_id]))
            assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
    assert len(texts[3]) == 2
    total = sum(r.length for r in packed)
    assert len(sequences) <= total / 256 * 1.02 + 1


def test_plan_gives_each_rank_one_place():
    histogram = {100: 1, 60: 5, 40: 4, 33: 7, 7: 50, 1: 90}
    places = set()
    for length, first, last, each, sequence, offset in plan_slots(histogram, 100):
        for rank in range(first, last + 1):
            nth = rank - first
            for k in range(length):
                cell = (sequence + nth // each, offset + nth % each * length + k)
                assert cell not in places and cell[1] < 100
                places.add(cell)
    total = sum(length * n for length, n in histogram.items())
    assert len(places) == total and len({s for s, _ in places}) == -(-total // 100)
    assert plan_slots({}, 100) == []


def test_no_documents(spark, documents):
    assert pack_pieces(materialise(token_pieces(documents([]), vocabulary_file()), "test")).count() == 0
    path = fresh_dir(spark, "test")
    write_token_shards(documents([]), path, vocabulary_file())
    assert read_token_shards(spark, path).count() == 0


@pytest.mark.parametrize("ids", [[], [0], [5, 5, 5], [70000, 1, 0, 70000], list(np.random.default_rng(1).integers(0, 50257, 5000))])
def test_wavelet_matrix_answers_like_the_plain_ids(ids):
    built = WaveletMatrix.build(np.array(ids, np.uint32))
    matrix = WaveletMatrix(built.to_bytes(), built.n_planes, built.size)
    assert matrix.decode().tolist() == ids
    for position in range(0, len(ids), 97):
        assert matrix.token(position) == ids[position]
    for token in {*ids[:20], 3, 1 << 20}:
        assert matrix.positions(token).tolist() == [i for i, x in enumerate(ids) if x == token]
        assert matrix.count(token) == ids.count(token)


def test_shards_return_all_ids_in_document_order(spark, documents, tokenizer):
    rows = [(i * 3, t) for i, t in enumerate(ODD_TEXTS)]
    random.Random(1).shuffle(rows)
    path = fresh_dir(spark, "test")
    write_token_shards(documents(rows), path, vocabulary_file(), end_id=2, shard_tokens=50)
    read = {r.doc_id: r for r in read_token_shards(spark, path).collect()}
    at = hashes = 0
    for doc_id, text in sorted(rows):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert read[doc_id].start == at
        assert zlib.crc32(bytes(read[doc_id].ids)) == zlib.crc32(np.array(ids, "<u4").tobytes())
        at, hashes = at + len(ids), hashes + ids.count(2)
    assert sum(r.occurrences for r in count_token(spark, path, 2).collect()) == hashes


def test_documents_in_flat_files_cross_blocks(spark, tmp_path):
    files = {"a": [1, 2, 9, 9, 3, 4, 5, 6, 7, 8, 1, 2, 3, 9], "b": [9], "c": [1, 2, 3, 4, 5, 6, 7], "d": [], "e": [1, 9, 5]}
    for name, ids in files.items():
        (tmp_path / name).write_bytes(np.array(ids, "<u2").tobytes())
    found = defaultdict(list)
    for r in document_token_counts(spark, str(tmp_path), end_id=9, block_bytes=6).orderBy("file", "document").collect():
        found[r.file[-1]].append((r.document, r.start, r.n_tokens, r.closed))
    assert found == {
        "a": [(0, 0, 2, True), (1, 3, 0, True), (2, 4, 9, True)],
        "b": [(0, 0, 0, True)],
        "c": [(0, 0, 7, False)],
        "e": [(0, 0, 1, True), (1, 2, 1, False)],
    }
