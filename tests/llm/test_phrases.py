import random
import re
from collections import Counter

import numpy as np

from larder.llm.phrases import Counters, Summary, _counted, mine_phrases
from larder.llm.word_hashes import mix


def plain_phrases(rows, min_count, top):
    runs, totals, longer = Counter(), Counter(), Counter()
    for lang, text in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            runs.update((lang, tuple(words[i:i + n])) for n in range(1, 5) for i in range(len(words) - n + 1))
    candidates = {key: a for key, a in runs.items() if a >= min_count and len(key[1]) > 1}
    for (lang, words), a in candidates.items():
        for n in range(2, len(words)):
            for i in range(len(words) - n + 1):
                longer[lang, words[i:i + n]] = max(longer[lang, words[i:i + n]], a)
    found = []
    for (lang, words), a in candidates.items():
        parts = [(runs[lang, words[:k]], runs[lang, words[k:]]) for k in range(1, len(words))]
        score, _, (left, right) = min((2_000_000 * a // (p[0] + p[1]), k, p) for k, p in enumerate(parts))
        if 100 * longer[lang, words] < 80 * a:
            found.append((lang, -score, -a, " ".join(words).encode(), left, right))
    ranks, out = Counter(), []
    for lang, score, a, phrase, left, right in sorted(found):
        ranks[lang] += 1
        if ranks[lang] <= top:
            out.append((lang, ranks[lang], phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def test_equals_counting_everything(spark):
    random_ = random.Random(3)
    # Made-up words and marks, among them letters that only full Unicode rules would change.
    words = ["the", "The", "of", "new", "york", "Zürich", "é", "a\x1fb", "x", "\t", ".", "!\n", "\r", "city", "ß", "İ", "big"]
    rows = [(random_.choice(["en", "EN", "de", None, "und"]),
             "".join(random_.choice(words) + random_.choice([" ", " ", "  ", "\t", ""]) for _ in range(random_.randrange(40)))) for _ in range(1200)]
    rows += [("en", None), ("en", ""), ("fr", " "), ("long", "no end " * 20000)]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, n int").repartition(5)
    for top in (2000, 3):
        assert sorted(map(tuple, mine_phrases(docs, top=top).collect())) == plain_phrases(rows, 30, top)
    assert mine_phrases(docs.where("false")).collect() == []


def test_summaries_keep_every_frequent_key():
    random_ = np.random.default_rng(4)
    keys = np.concatenate([np.repeat(np.arange(20), 30), random_.integers(100, 40_000, 20_000)]).astype(np.uint32)
    random_.shuffle(keys)
    summary = Summary(capacity=3 * len(keys) // 30, min_count=30)
    for part in np.array_split(keys, 50):
        summary.add(*np.unique(part, return_counts=True))
    kept = summary.survivors()
    assert 0 < summary.lowered < 30 and len(kept) < 200
    assert set(range(20)) <= set(kept.tolist())


def test_counted_phrases_travel_in_a_few_bytes():
    # Made-up words: 20,000 phrases of two languages.
    names = [(["en", "a\nb"][i % 2], f"word{i // 100} next{i % 100}") for i in range(20_000)]
    counters = Counters()
    counters.add(mix(np.arange(20_000, dtype=np.uint64)), np.arange(20_000), 2, lambda first, n: names[first])
    sent = counters.by_range(4)
    assert sum(len(row["phrases"]) + len(row["counts"]) for row in sent.to_pylist()) < 8 * 20_000
    found = [row for sent_row in sent.to_pylist() for row in _counted(sent_row).to_pylist()]
    assert sorted((row["lang"], row["phrase"], row["n"]) for row in found) == sorted((*name, 1) for name in names)
