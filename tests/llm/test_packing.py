import os
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kestrel.llm.packing import TIERS, deal_steps, fill_windows, pack_documents
from kestrel.llm.word_tokens import ChunkTokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TOKENIZER = Tokenizer.from_file(PATH)
TOKENIZER.encode_special_tokens = True


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 9000), max_size=40))
def test_windows_hold_every_id_once_without_padding(lengths):
    seen = defaultdict(list)
    for size, pieces in fill_windows(lengths):
        assert sum(count for _, _, count in pieces) == size
        assert size & (size - 1) == 0 and size <= TIERS[0]
        for doc, start, count in pieces:
            seen[doc].append((start, count))
    for doc, length in enumerate(lengths):
        at = 0
        for start, count in sorted(seen[doc]):
            assert start == at
            at += count
        assert at == length


def test_steps_are_balanced():
    sizes = [4096] * 30 + [1024] * 17 + [512] * 5
    load = defaultdict(int)
    for size, step in zip(sizes, deal_steps(sizes), strict=True):
        load[step] += size
    assert max(load.values()) - min(load.values()) <= 1024


@settings(max_examples=150, deadline=None)
@given(st.text(max_size=40) | st.text("aA'sStT 0.,éÉΣσİ́\x1c\x85\n<|>endoftx", max_size=60))
def test_chunk_ids_equal_whole_text_ids(text):
    expected = TOKENIZER.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(CHUNKS.ids(text), "<u4").tolist() == expected


CHUNKS = ChunkTokens(PATH)


def test_round_trip_with_odd_rows(spark):
    texts = [(1, "One two three."), (2, None), (3, ""), (4, "word " * 9000), (5, "same"), (5, "same"),
             (None, "no id")]
    docs = spark.createDataFrame([(i, t, 7) for i, t in texts], "doc_id bigint, text string, ids int")
    rows = pack_documents(docs, PATH).collect()
    got, sequences = defaultdict(int), defaultdict(list)
    for r in rows:
        got[r.doc_id] += len(r.ids) // 4
        sequences[r.sequence_id].append((r.offset, len(r.ids) // 4, r.window))
    expected = defaultdict(int)
    for i, t in texts:
        expected[i] += len(TOKENIZER.encode(t or "", add_special_tokens=False).ids) + 1
    assert got == expected
    for pieces in sequences.values():
        at = 0
        for offset, count, window in sorted(pieces):
            assert offset == at
            at += count
        assert at == window
    long = sorted((r.start, r.ids) for r in rows if r.doc_id == 4)
    ids = np.frombuffer(b"".join(i for _, i in long), "<u4").tolist()
    assert ids == TOKENIZER.encode("word " * 9000, add_special_tokens=False).ids + [2]


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id bigint, text string"), PATH).count() == 0
