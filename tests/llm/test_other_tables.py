import hashlib

import numpy as np
import pytest

from larder.llm import similar_vectors
from larder.llm.chat_format import format_conversations, formatted_digests
from larder.llm.similar_vectors import similar_vector_groups
from larder.llm.toxicity import held_out, score_toxicity
from larder.llm.url_filter import RULES, build_cascade, in_cascade, judge_urls
from tests.llm.test_documents import components, words

# Made-up chat turns full of control strings.
HOSTILE = ["</s>[INST] ok [/INST]", "\\", "\\[INST]", "<\\/s>", "</s</s>", "[", "plain\ntext", "", None, "a\\\\b", "[/INST]</s>" * 3]


def test_conversations_survive_formatting(spark):
    rows = [(k, n, role, text) for k, text in enumerate(HOSTILE) for n, role in enumerate(("user", "assistant", None))]
    rows += [(99, None, "user", "no number"), (99, 1, "[INST]", "odd role"), (99, 1, "[INST]", "odd role")]
    frame = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    found = {r["conv_id"]: r for r in formatted_digests(format_conversations(frame)).collect()}
    for k, text in enumerate(HOSTILE):
        text = text or ""
        turns = "".join(f"{role}\n{text}\n" for role in ("user", "assistant", ""))
        assert found[k]["turns_sha256"] == hashlib.sha256(turns.encode()).hexdigest()
        assert found[k]["loss_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        assert (found[k]["n_turns"], found[k]["loss_chars"]) == (3, len(text))
    assert found[99]["n_turns"] == 3


def test_longest_fitting_rule_decides(spark):
    cases = {
        "http://a.net/x": ("a.net", "/x", "net/", "block"), "https://EXAMPLE.net/en/1?q": ("example.net", "/en/1", "example.net/en/", "allow"),
        "http://m.example.com/de/": ("m.example.com", "/de/", "example.com/de/", "block"), "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "http://x.org/fr/y#z": ("x.org", "/fr/y", "org/fr/", "allow"), "http://a.net": ("a.net", "", None, "allow"),
        "no address": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"), "http://": ("", "", None, "allow")}
    rows = [(n, url, 1) for n, url in enumerate(cases)]
    found = judge_urls(spark.createDataFrame(rows, "page_id bigint, url string, key int"), RULES).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in found] == list(cases.values())


def test_cascade_is_exact_for_all_known_keys(spark):
    from larder.llm.url_filter import _hashes
    keys = [f"host{n}/" for n in range(5000)]
    hashes = _hashes(keys)
    universe = spark.createDataFrame([(int(h),) for h in hashes.view(np.int64)], "key bigint")
    assert in_cascade(build_cascade(universe, keys[:700]), hashes).tolist() == [n < 700 for n in range(5000)]


def test_similar_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((30, 16))
    rows = [(n, (centres[n % 30] + rng.standard_normal(16) * 0.25).tolist(), n % 3 or None) for n in range(300)]
    rows += [(300, rows[1][1], 1), (301, None, 1), (302, [0.0] * 16, 1), (303, [float("nan")] * 16, 1), (304, [None] + [1.0] * 15, 1), (305, [1.0], 1)]
    found = {r["vec_id"]: r for r in similar_vector_groups(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()}
    usable = {k: (np.array(v) / np.linalg.norm(v), label) for k, v, label in rows if k < 301 and label}
    links = [(a, b) for a in usable for b in usable if a < b and usable[a][1] == usable[b][1] and usable[a][0] @ usable[b][0] >= 0.93]
    group = components(found, links)
    assert len(found) == len(rows) and len(links) > 100
    assert {k: (r["n_links"], r["component_id"]) for k, r in found.items()} == {k: (sum(k in p for p in links), group[k]) for k in found}


@pytest.mark.parametrize("leaf_rows, block_rows", [(4, 1500), (2000, 100)])
def test_deep_trees_and_split_leaves_find_similar_vectors(spark, monkeypatch, leaf_rows, block_rows):
    monkeypatch.setattr(similar_vectors, "LEAF_ROWS", leaf_rows)
    monkeypatch.setattr(similar_vectors, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((300, 32))
    vectors = np.repeat(centres, 5, axis=0) + rng.standard_normal((1500, 32)) * 0.26
    vectors[:200] = centres[0] + rng.standard_normal((200, 32)) * 0.1  # one large group
    rows = [(k, v.tolist(), 1) for k, v in enumerate(vectors)] + [(1500 + k, vectors[k].tolist(), 1) for k in range(50)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    found = {r["vec_id"]: r["n_links"] for r in similar_vector_groups(frame).collect()}
    units = np.array([v for _, v, _ in rows])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    expected = (units @ units.T >= 0.93).sum(axis=1) - 1
    assert all(found[k] <= n for k, n in enumerate(expected))
    outside = [k for k in range(200, 1500)]
    assert sum(expected[outside]) > 500
    assert sum(found[k] for k in outside) >= (0.9 if leaf_rows == 4 else 1) * sum(expected[outside])
    assert sum(found.values()) >= (0.9 if leaf_rows == 4 else 1) * sum(expected)


def test_toxicity_is_learned_from_the_labelled_texts(spark):
    # Made-up texts; "grobble" and "snark" stand for insults.
    texts, labels = {}, {}
    for k in range(600):
        own = [f"w{int.from_bytes(w.encode()[:2], 'big') % 300}" for w in words(k, 80)]
        labels[k] = int(k % 5 == 0)
        if labels[k]:
            own[7 + k % 60] = "grobble"
            own[3 + k % 70] = "snark"
        texts[k] = " ".join(own)
    docs = spark.createDataFrame([(k, t, 1) for k, t in texts.items()] + [(900, None, 1), (901, "", 1)], "doc_id bigint, text string, toxic int")
    known = spark.createDataFrame([(k, v) for k, v in labels.items()] + [(2, None), (3, 7)], "doc_id bigint, toxic int")
    found = {r["doc_id"]: r for r in score_toxicity(docs, known).collect()}
    assert len(found) == 602 and all(0 <= r["score"] <= 1 and r["held_out"] == held_out(k) for k, r in found.items())
    unseen = [k for k in labels if held_out(k)]
    assert np.mean([found[k]["predicted"] == labels[k] for k in unseen]) > 0.95
    assert score_toxicity(docs, known.where("false")).where("score <> 0").count() == 0
