"""Packing: ids against the whole tokenizer, and every id in exactly one place."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from runlens.llm.packing import WordIds, balance, fill_windows, pack_sequences

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
TEXTS = ["Plain words, and MORE words.", "it's we'll they'd 'quoted' don't", "ÉTÉ café straße ΟΔΟΣ İstanbul ñandú",
         "a b\x1cc\x85d   e", "x<|endoftext|>y <|endoftext|>", "12345 3.14 $$$ ??!", "汉字 テスト 한국어 🙂🙂", "\x00\x01 tab\tend\n"]


def test_word_ids_equal_the_whole_tokenizer():
    whole, words = Tokenizer.from_file(VOCABULARY), WordIds(VOCABULARY)
    for part in (TEXTS, [t for t in TEXTS if "<|" not in t], TEXTS[:1]):
        check_ids(part, whole, words)


def check_ids(texts, whole, words):
    raw = [t.encode() for t in texts]
    offsets = np.cumsum([0, *map(len, raw)])
    for text, ids in zip(texts, words.encode(np.frombuffer(b"".join(raw), np.uint8), offsets)):
        assert ids.tolist() == whole.encode(text, add_special_tokens=False).ids + [1], text


def test_differencing_balances_and_fits():
    lengths = np.random.default_rng(1).integers(1, 2048, 400)
    sums = np.bincount(balance(lengths, 40), lengths, 40)
    assert sums.sum() == lengths.sum() and sums.max() - sums.min() < 200
    window = fill_windows(lengths, 2048)
    filled = np.bincount(window, lengths)
    assert filled.max() <= 2048 and filled.sum() / (len(filled) * 2048) > 0.95


def test_each_id_lies_in_exactly_one_piece(spark):
    rng = random.Random(4)
    texts = [*TEXTS, None, "", "same text", "same text"] + [" ".join(rng.choices("alpha beta gamma".split(), k=k)) for k in (30, 400, 5000)]
    rows = [(i if i != 3 else None, t, i) for i, t in enumerate(texts)] + [(7, TEXTS[7], 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, start int")
    found = pack_sequences(table, VOCABULARY, capacity=256, with_ids=True).collect()
    whole = Tokenizer.from_file(VOCABULARY)
    expected = sorted((str(d), i, tuple(ids[i:i + 256]), len(ids)) for d, t, _ in rows
                      for ids in [whole.encode(t or "", add_special_tokens=False).ids + [1]] for i in range(0, len(ids), 256))
    assert sorted((str(r.doc_id), r.start, tuple(r.ids), r.doc_tokens) for r in found) == expected
    assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and r.length == len(r.ids) for r in found)
    places = {}
    for r in found:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in places.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 256
    assert pack_sequences(table.limit(0), VOCABULARY).count() == 0
