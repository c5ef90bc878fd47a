import os

from kestrel.llm import decontamination, ngram_join
from kestrel.llm.word_tokens import ChunkTokens


def test_a_worker_keeps_the_memo_of_one_job_only():
    ngram_join.shingles("green river stone")
    assert len(ngram_join._hashes) == 3
    decontamination._codes_of("green river")
    assert not ngram_join._hashes
    tokens = ChunkTokens(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = tokens.ids("green river")
    assert not decontamination._codes
    ngram_join.shingles("green river stone")
    assert not tokens and not tokens.pieces
    assert tokens.ids("green river") == ids
