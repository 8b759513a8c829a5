from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from creditshare.llm.packing import pack_documents, pack_lengths, token_sequences
from tests.llm.samples import ODD_TEXTS, odd_documents, prose


def _tokens(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(text or "", add_special_tokens=False).ids + [2] for text in texts]


def _best_fit_decreasing(lengths, longest=1024):
    """Sequences used when each piece, longest first, goes where it leaves the least room."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [k for k, room in enumerate(rooms) if room >= length]
        if fitting:
            rooms[min(fitting, key=rooms.__getitem__)] -= length
        else:
            rooms.append(longest - length)
    return len(rooms)


def _texts():
    rng = random.Random(8)
    odd = ["  two  blanks \n \n end ", "it's <|endoftext|> we'll   x", "Ünï 漢字 🙂  \t", "a\x1cb \x85 c"]
    return ODD_TEXTS + odd + [prose(rng, rng.choice((5, 40, 160, 900))) for _ in range(150)]


def test_pieces_hold_the_tokens_without_gaps(spark):
    texts = _texts()
    tokens = _tokens(texts)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(odd_documents(spark, texts)).collect():
        ids = tokens[r.doc_id][r.start : r.start + r.length]
        assert len(ids) == r.length and r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        pieces[r.doc_id].append((r.piece, r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    for k, ids in enumerate(tokens):
        found = sorted(pieces[k])
        assert [p[0] for p in found] == list(range(-(-len(ids) // 1024)))
        assert sum(p[2] for p in found) == len(ids) and all(p[2] == 1024 for p in found[1:])
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(sequences) <= _best_fit_decreasing([n for parts in pieces.values() for _, _, n in parts])


def test_sequences_join_back_to_the_documents(spark):
    texts = _texts()[:60]
    docs = odd_documents(spark, texts)
    places = defaultdict(list)
    for r in pack_documents(docs).collect():
        places[r.doc_id].append((r.piece, r.sequence_id, r.offset, r.length))
    sequences = {r.sequence_id: r.ids for r in token_sequences(docs).collect()}
    for k, ids in enumerate(_tokens(texts)):
        assert [t for _, s, o, n in sorted(places[k]) for t in sequences[s][o : o + n]] == ids


def test_any_histogram_is_packed_whole():
    rng = np.random.default_rng(9)
    for used in (1, 3, 40, 1000):
        counts = np.zeros(1025, np.int64)
        counts[rng.integers(1, 1025, used)] = rng.integers(1, 5000, used)
        packed = np.zeros(1025, np.int64)
        for pattern, repeats in pack_lengths(counts):
            assert sum(pattern) <= 1024 and repeats > 0
            for length in pattern:
                packed[length] += repeats
        assert (packed == counts).all()


def test_repeated_rows_and_an_empty_table(spark):
    docs = odd_documents(spark, ["a b c", "d"])
    assert pack_documents(docs.union(docs)).select("sequence_id", "offset").distinct().count() == 4
    assert pack_documents(docs.limit(0)).count() == 0
