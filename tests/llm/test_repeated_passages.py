import random

from larder.llm.repeated_passages import remove_repeated_passages

DOCS = "doc_id bigint, text string, removed string, id int, place int"  # names that clash with inner ones


def words(seed, n):
    """Made-up words."""
    random_ = random.Random(seed)
    return ["".join(random_.choices("abcdefgh", k=random_.randint(3, 7))) for _ in range(n)]


def cuts(spark, texts, **options):
    rows = [(k, t, "x", 1, 1) for k, t in texts.items()]
    return {r["doc_id"]: r for r in remove_repeated_passages(spark.createDataFrame(rows, DOCS).repartition(3), **options).collect()}


def test_repeated_lines_go_and_keep_their_places(spark):
    line, formula = " ".join(words(1, 16)), " ".join(words(2, 9))
    texts = {3: f"Own start\n{line.upper()}\nown end", 1: f"{line}\n{formula}", 2: f"{formula}\nmore", 5: None, 6: "", None: line, 7: line}
    found = cuts(spark, texts)
    assert {k: r["text"] for k, r in found.items()} == texts | {3: "Own start\nown end", 7: ""}
    [cut] = found[3]["removed"]
    assert texts[3][cut["start"]:cut["start"] + cut["length"]].strip() == line.upper() and cut["kept_doc_id"] == 1
    assert found[3]["id"] == 1 and cuts(spark, {}) == {}


def test_fragments_of_different_documents_are_not_added_up(spark):
    sources = {k: " ".join(words(k, 60)) for k in range(1, 40)}
    texts = dict(sources)
    for k in range(100, 139):
        a, b = (sources[1 + (k * step) % 39].split() for step in (1, 7))
        texts[k] = " ".join(words(k, 10) + a[20:35] + b[30:45] + words(k + 1000, 10))
    assert {k: r["text"] for k, r in cuts(spark, texts).items()} == texts


def test_only_words_in_repeated_passages_go(spark):
    """Against brute force: a word may go only inside 25 words that an earlier text holds, and passages of 51 words must go."""
    random_ = random.Random(7)
    texts = {k: words(k, random_.randint(30, 200)) for k in range(60)}
    planted = []
    for k in range(60, 120):
        source = texts[random_.randrange(60)]
        size = random_.randint(10, 80)
        start = random_.randrange(max(1, len(source) - size))
        part, before = source[start:start + size], words(k, random_.randint(0, 30))
        texts[k] = before + part + words(k + 1000, random_.randint(0, 30))
        if len(part) > 50:
            planted.append((k, len(before), len(before) + len(part)))
    found = cuts(spark, {k: " ".join(t) for k, t in texts.items()})
    seen = set()
    for k, text in texts.items():
        windows = [tuple(text[i:i + 25]) for i in range(len(text) - 24)]
        repeated = {i + j for i, window in enumerate(windows) if window in seen for j in range(25)}
        seen.update(windows)
        kept = [w for i, w in enumerate(text) if i not in repeated]
        assert found[k]["text"].split() == kept, k
    assert len(planted) > 5 and all(found[k]["removed"] for k, _, _ in planted)
