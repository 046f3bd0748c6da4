import random

import numpy as np
import pyarrow as pa

from larder.llm.decontamination import MASKS, MIN_WORDS, benchmark_overlaps, equal_stretches
from larder.llm.word_hashes import word_hashes

DOCS = "doc_id bigint, text string, id string, hits int"  # the last two clash with inner names


def words(seed, n):
    """Made-up words."""
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=rng.randint(4, 9))) for _ in range(n)]


def frame(spark, texts):
    return spark.createDataFrame([(k, t, "x", 0) for k, t in texts], DOCS)


def items(spark, texts):
    return spark.createDataFrame(texts, "item_id bigint, text string")


def test_no_accepted_stretch_of_any_length_escapes_all_masks():
    """Extend stretches word by word along all ways that no mask meets, until no way gets a better balance."""
    masks, states = [int(m, 2) for m in MASKS], 1 << max(map(len, MASKS)) - 1
    best = np.full((states, MIN_WORDS + 1), -10_000)  # by last words and number of equal words
    best[0, 0] = 0
    for _ in range(100):
        longer = best.copy()
        for word, gain in ((0, -2), (1, 1)):
            last = np.arange(states) << 1 | word
            free = np.all([last & m != m for m in masks], axis=0)
            for n in range(MIN_WORDS + 1):
                np.maximum.at(longer[:, min(MIN_WORDS, n + word)], last[free] % states, best[free, n] + gain)
        if (longer == best).all():
            break
        best = longer
    else:
        raise AssertionError("some endless way escapes")
    assert best[:, MIN_WORDS].max() <= 0


def test_overlaps_equal_a_comparison_at_every_shift(spark):
    rng = random.Random(3)
    benchmark = [(k, " ".join(words(k, rng.randint(13, 45)))) for k in range(25)]
    texts = []
    for k in range(300):
        own = benchmark[k % 25][1].split()
        if k % 3 == 0:
            own = [w if i % 5 != 4 else "replaced" for i, w in enumerate(own)]
        else:
            own = [w if rng.random() > (k % 7) / 18 else "replaced" for w in own]
        texts.append((k, " ".join(words(1000 + k, k % 11) + own[k % 4:] + words(2000 + k, k % 6))))
    hashed = [[h[b[i]:b[i + 1]] for _, h, b in word_hashes(pa.array([t for _, t in table])) for i in range(len(b) - 1)]
              for table in (texts, benchmark)]
    expected = set()
    for doc, text in enumerate(hashed[0]):
        for item, other in enumerate(hashed[1]):
            for shift in range(1 - len(other), len(text)):
                low, high = max(0, -shift), min(len(other), len(text) - shift)
                equal = text[low + shift:high + shift] == other[low:high]
                expected |= {(doc, item, low + shift + a, low + a, b - a, n) for a, b, n in equal_stretches(equal, 13)}
    found = [tuple(r) for r in benchmark_overlaps(frame(spark, texts), items(spark, benchmark)).collect()]
    assert set(found) == expected and len(found) == len(expected) > 100
    every_fifth = {k for k in range(0, 300, 3) if len(benchmark[k % 25][1].split()) >= 23}
    assert every_fifth <= {r[0] for r in found}


def test_all_stretches_of_a_long_item_are_reported(spark):
    item = words(1, 60)
    text = item[:20] + words(2, 20) + item[40:]
    found = benchmark_overlaps(frame(spark, [(1, " ".join(text))]), items(spark, [(5, " ".join(item))])).collect()
    assert sorted(tuple(r) for r in found) == [(1, 5, 0, 0, 20, 20), (1, 5, 40, 40, 20, 20)]


def test_short_items_count_as_a_whole(spark):
    seven = words(1, 7)
    texts = [(1, " ".join(["so", *seven, "on"])), (2, " ".join(seven[:6])), (3, "Yes  indeed"), (4, "yes indeed it is"),
             (5, " ".join([*seven[:3], "replaced", *seven[4:]]))]
    found = benchmark_overlaps(frame(spark, texts), items(spark, [(1, " ".join(seven)), (2, "yes indeed")])).collect()
    assert sorted(tuple(r) for r in found) == [(1, 1, 1, 0, 7, 7), (3, 2, 0, 0, 2, 2)]


def test_nulls_repeats_and_empty_tables(spark):
    text = " ".join(words(1, 15))
    docs = frame(spark, [(None, text), (1, text), (1, text), (2, None), (3, ""), (4, " \n ")])
    benchmark = items(spark, [(7, text), (7, text), (None, text), (8, None), (9, "")])
    found = [(r["doc_id"], r["item_id"]) for r in benchmark_overlaps(docs, benchmark).collect()]
    assert sorted(found, key=str) == sorted([(d, i) for d in (None, 1, 1) for i in (None, 7)], key=str)
    assert benchmark_overlaps(docs, benchmark.where("false")).collect() == []
    assert benchmark_overlaps(docs.where("false"), benchmark).collect() == []
