import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa

from larder.llm.token_alignment import align_tokenizers, aligner, shared_cuts
from larder.llm.token_ids import tokenizer_path

# Made-up parts of texts; the sign '▁' cannot be told from a blank by one tokenizer.
PARTS = [" ", "  ", "\n", "\t", "a", "the", "'s", "é", "漢", "。", "\xa0", "१", ".", "<|endoftext|>", "</s>", "word", "😀", " x", "\x00", "tion", "<0x41>"]


def test_cuts_are_the_shared_values():
    random_ = np.random.default_rng(1)
    for _ in range(500):
        a, b = (np.append(np.sort(random_.choice(60, random_.integers(0, 40), replace=False)), 60) for _ in range(2))
        assert shared_cuts(a, b).tolist() == np.flatnonzero(np.isin(a, b)).tolist()


def plain_alignment(text):
    """Groups as lists of ids, token by token."""
    if not text:
        return [], [], []
    sides = aligner(tokenizer_path(), tokenizer_path(name="piece_bpe_32k.model")).sides
    ids = [side.encode([" " + text])[0] for side in sides]
    spelt = [[side.token_bytes[i] for i in own] for side, own in zip(sides, ids, strict=True)]
    if any(b"".join(own) != (" " + text).encode() for own in spelt):
        return [], [], []
    ends = [np.cumsum(list(map(len, own))).tolist() for own in spelt]
    groups, done = [], [0, 0]
    for end in sorted(set(ends[0]) & set(ends[1])):
        upto = [own.index(end) + 1 for own in ends]
        groups.append(tuple(own[s:e] for own, s, e in zip(ids, done, upto, strict=True)))
        done = upto
    return *ids, groups


def test_equals_token_by_token_alignment(spark):
    random_ = random.Random(5)
    texts = ["".join(random_.choices(PARTS, k=random_.randrange(14))) for _ in range(400)]
    texts += [None, "", "same text", "same text", "with▁sign", "long " * 3000, "w" * 3000]
    rows = [(i if i else None, text, "x") for i, text in enumerate(texts)]
    found = align_tokenizers(spark.createDataFrame(rows, "doc_id bigint, text string, links string").repartition(3)).collect()
    aligned = [plain_alignment(text) for text in texts]
    links = Counter((a[-1], b[-1]) for _, _, groups in aligned for a, b in groups)
    best = Counter()
    for (_, b), n in links.items():
        best[b] = max(best[b], n)
    expected = {}
    for (id_, _, _), (a, b, groups) in zip(rows, aligned, strict=True):
        own = [(g[0][-1], g[1][-1]) for g in groups]
        spelt = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        expected[id_] = (id_, len(a), len(b), len(groups), len(own), sum(links[p] == best[p[1]] for p in own), sum(links[p] for p in own),
                         hashlib.sha256(spelt.encode()).hexdigest() if groups else "")
    assert {r["doc_id"]: tuple(r) for r in found} == expected and len(found) == len(rows)


def test_no_texts(spark):
    assert align_tokenizers(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


def test_different_words_are_encoded_together(monkeypatch):
    known = aligner(tokenizer_path(), tokenizer_path(name="piece_bpe_32k.model"))
    given = []
    for side in known.sides:
        monkeypatch.setattr(side, "encode", lambda texts, encode=side.encode: given.append(len(texts)) or encode(texts))
    [(n_a, *_)] = known.align(pa.array([" ".join(f"word{i}" for i in range(640))]))
    assert n_a[0] >= 640
    assert sum(given) == 2 * 640 // 64
