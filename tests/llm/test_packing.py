import numpy as np
from tokenizers import Tokenizer

from playmetrics.llm.packing import PackingCost, pack_documents, pack_lengths
from playmetrics.llm.queries import tokenizer_json
from tests.llm.helpers import documents, words


def test_pieces_rebuild_every_document(spark):
    texts = [None, "", " \n", "It's DON'T, 42!", "É́ café ΣΑΣ İ 中文", "a\x1cb\xa0c <|endoftext|>x",
             " ".join(words(1, 30_000)), "same", "same"]
    json = tokenizer_json()
    rows = pack_documents(documents(spark, texts), json, capacity=64).collect()
    plain = Tokenizer.from_str(json)
    for doc_id, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in pieces]).tolist()
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert [r.start for r in pieces] == np.cumsum([0, *(r.length for r in pieces)])[:-1].tolist()
        assert {r.doc_tokens for r in pieces} == {len(ids)}
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        ends = 0
        for offset, length in sorted(pieces):
            assert offset == ends
            ends += length
        assert ends <= 64


def test_packing_is_tight_and_balances_cost():
    rng = np.random.default_rng(3)
    lengths = rng.integers(1, 300, 500)
    pieces = pack_lengths(lengths, 256, PackingCost(1, 1 / 256))
    assert pieces[:, 3].max() + 1 == -(-lengths.sum() // 256) or pieces[:, 3].max() < lengths.sum() / 256 + 1
    assert np.bincount(pieces[:, 0], pieces[:, 2]).tolist() == lengths.tolist()
    assert len(pack_lengths(np.zeros(0, np.int64), 256, PackingCost())) == 0


def test_empty_table(spark):
    assert pack_documents(documents(spark, []), tokenizer_json()).count() == 0
