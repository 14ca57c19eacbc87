import re
from collections import Counter

import numpy as np
import pyarrow as pa

from playmetrics.llm import byte_network, quality_rules
from playmetrics.llm.labelled import labelled_sample
from playmetrics.llm.text_arrays import find_words, text_slices
from tests.llm.helpers import documents, words


def _counts(text):
    """The statistics by their plain definition."""
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(w, w[1:], w[2:]))
    repeated = {k + j for k, x in enumerate(zip(w, w[1:], w[2:])) if windows[x] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_text_statistics(spark):
    texts = ["", None, "a b c a b c", "é\n é\né\n\n \n#*$ <x>|", "a b\na b\na b", " ".join(words(1, 2000, 50)), "\n", "x"]
    model = quality_rules.train(pa.array([], pa.string()), np.zeros(0, np.float32))
    rows = quality_rules.score_rules(documents(spark, texts), model).collect()
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _counts(texts[r.doc_id] or "")
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert r.kept == (not r.base_failed)


def _labelled(seed, n):
    """Made-up texts: plain words are good, words with marks are bad."""
    y = np.arange(n) % 2
    texts = [" ".join(w if good else w.upper() + "!!" for w in words(seed + k, 20 + k)) for k, good in enumerate(y)]
    return pa.array(texts), y.astype(np.float32)


def test_models_tell_held_out_texts_apart(spark):
    texts, labels = _labelled(0, 200)
    others, truth = _labelled(5000, 100)
    docs = documents(spark, others.to_pylist())
    scored = byte_network.score_documents(docs, byte_network.train(texts, labels, steps=150))
    assert scored.columns == [c for c in docs.columns if c != "score"] + ["score"]
    assert np.mean([(r.score >= 0.5) == truth[r.doc_id] for r in scored.collect()]) > 0.95
    judged = quality_rules.score_rules(docs, quality_rules.train(texts, labels)).collect()
    assert np.mean([(r.probability >= 0.5) == truth[r.doc_id] for r in judged]) > 0.95


def test_rules_score_a_text_alike_in_any_company(spark):
    model = quality_rules.train(*_labelled(0, 100))
    texts = ["", "a", "abc", "abcd", *_labelled(900, 12)[0].to_pylist()]
    together = {r.doc_id: r.probability for r in quality_rules.score_rules(
        documents(spark, texts).coalesce(1), model).collect()}
    for k, text in enumerate(texts):
        alone = model.probabilities(part := next(text_slices(pa.array([text]))), find_words(part))
        assert abs(alone[0] - together[k]) < 1e-12


def test_network_gradient_matches_differences():
    texts, labels = _labelled(0, 6)
    (part,) = byte_network.text_slices(texts)
    net = byte_network.ByteNetwork.start()
    net.mean_weights[:], net.max_weights[:] = 0.3, -0.2

    def loss():
        p = net.scores(part)
        return -np.mean(np.log(np.where(labels > 0, p, 1 - p)))

    gradient = byte_network._gradients(net, part, labels)[0]
    for at in zip(*np.unravel_index(np.argsort(-np.abs(gradient).ravel())[:5], gradient.shape)):
        old, step = net.taps[at], 1e-3
        net.taps[at] = old + step
        up = loss()
        net.taps[at] = old - step
        down = loss()
        net.taps[at] = old
        assert abs((up - down) / (2 * step) - gradient[at]) < 0.1 * abs(gradient[at]) + 1e-4


def test_sample_takes_clear_labels_only(spark):
    docs = documents(spark, ["a", "b", None, "d", "e"])
    labels = spark.createDataFrame([(0, 1), (1, 0), (1, 1), (2, 1), (3, None), (None, 1), (4, 0), (4, 0)],
                                   "doc_id long, quality int")
    texts, values = labelled_sample(docs, labels)
    assert sorted(zip(texts.to_pylist(), values.tolist())) == [("a", 1.0), ("e", 0.0)]
