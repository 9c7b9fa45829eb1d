"""Token ids against the tokenizers library, on odd texts made up for the tests."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest

from queuecast.llm import packing, tokens, training_order

MARK = "<|endoftext|>"
TEXTS = ["plain words", f"a  {MARK}", f"{MARK}", f"{MARK}{MARK} {MARK}  b", f" {MARK}bar", f"foo {MARK} bar's{MARK}'s", "<|endo", "ftext|>", "ends in blanks  ", "next",
         "", None, "x\n\n  y\t\tz ", "é è  ü 日本 語", "<|endoftext|", ">", f"tab\t{MARK}\n", " ", "  ", "word " * 3000]


@pytest.fixture(scope="module")
def expected():
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(os.path.join(tokens.tokenizer_folder(), "byte_bpe_50k.json"))
    return [library.encode(text or "", add_special_tokens=False).ids for text in TEXTS]


def test_pieces_hold_the_ids_of_the_library(spark, expected):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").coalesce(1)
    pieces = {}
    for row in packing.pack_documents(docs, capacity=512).collect():
        pieces.setdefault(row.doc_id, []).append(row)
    for number, ids in enumerate(expected):
        ids, own = [*ids, 0], sorted(pieces[number], key=lambda row: row.piece)
        assert [row.start for row in own] == list(np.cumsum([0, *[row.length for row in own]])[:-1]) and sum(row.length for row in own) == len(ids)
        for row in own:
            assert row.ids_crc32 == zlib.crc32(np.array(ids[row.start:row.start + row.length], "<u4").tobytes())


def test_shards_hold_the_ids_of_the_library(spark, expected, tmp_path):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").coalesce(1)
    count = training_order.write_shards(docs, str(tmp_path / "shards"), key=5, sequence_tokens=32, shard_sequences=50)
    rows = training_order.read_shards(spark, str(tmp_path / "shards"), sequence_tokens=32, shard_sequences=50).collect()
    assert sorted(row.slot for row in rows) == list(range(count))
    places = training_order.slots(np.arange(count), count, 5)
    by_slot = {row.slot: np.frombuffer(row.ids, "<u2").tolist() for row in rows}
    stream = [token for slot in places.tolist() for token in by_slot[slot]]
    wanted = [token for ids in expected for token in (*ids, 0)]
    assert stream[:len(wanted)] == wanted and set(stream[len(wanted):]) <= {0}
