import itertools
import random
import re
import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from larder.llm import near_duplicates
from larder.llm.components import connected_components
from larder.llm.decontamination import benchmark_overlaps
from larder.llm.near_duplicates import near_duplicate_groups
from larder.llm.repeated_passages import remove_repeated_passages
from larder.llm.sharding import shard_documents
from larder.llm.word_hashes import word_hashes

DOCS = "doc_id bigint, text string, id string, size int"  # the last two clash with inner names


def words(seed, n):
    """Made-up words."""
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n)]


def frame(spark, texts):
    return spark.createDataFrame([(k, t, "x", 0) for k, t in texts.items()], DOCS)


def components(nodes, links):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n
    for a, b in links:
        x, y = root(a), root(b)
        parent[max(x, y)] = min(x, y)
    return {n: root(n) for n in nodes}


def test_word_hashes_follow_the_words():
    texts = ["Ab c", "", None, " c\tAB ", "ab c", "é É"]
    found = [h[b[i]:b[i + 1]].tolist() for _, h, b in word_hashes(pa.array(texts)) for i in range(len(b) - 1)]
    assert found[0] == found[3][::-1] and found[1] == found[2] == []
    assert len(found[4]) == 1 and len(set(found[5])) == 2


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(50, 60)] + [(7, 7), (200, 201), (201, 200)]
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    expected = components({n for link in links for n in link}, links)
    assert {r["node"]: r["component"] for r in found} == expected and len(found) == len(expected)


def test_near_duplicates_equal_brute_force(spark):
    texts = {0: None, 1: "", 2: "one", 3: "One", 4: "one two", 5: " \n "}
    for group in range(4):
        base = words(group, 120)
        for copy in range(8):
            own, rng = list(base), random.Random(100 * group + copy)
            for _ in range(copy):
                own[rng.randrange(len(own))] = "changed"
            texts[10 + 10 * group + copy] = " ".join(own)
    texts[90] = texts[10]
    texts[91] = " ".join(words(9, 30_000))
    sets = {}
    for k, text in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[k] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    links = [(a, b) for a, b in itertools.combinations(sets, 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicate_groups(frame(spark, texts)).collect()}
    expected = components(sets, links)
    assert found == {k: (len(s), expected[k], expected[k] == k) for k, s in sets.items()}


def test_pairs_inside_a_large_family_of_less_similar_texts_are_found(spark):
    base, rng = words(1, 404), random.Random(2)

    def changed(text, n):
        own = list(text)
        for place in rng.sample(range(0, 404, 6), n):
            own[place] = f"w{rng.getrandbits(60)}"
        return own
    texts = [changed(base, 7) for _ in range(980)]
    for _ in range(10):
        parent = changed(base, 3)
        texts += [changed(parent, 4), changed(parent, 4)]
    rng.shuffle(texts)
    sets = [{hash(tuple(t[i:i + 5])) for i in range(400)} for t in texts]
    links = [(a, b) for a, b in itertools.combinations(range(len(sets)), 2)
             if 100 * (both := len(sets[a] & sets[b])) >= 80 * (len(sets[a]) + len(sets[b]) - both)]
    found = near_duplicate_groups(frame(spark, {k: " ".join(t) for k, t in enumerate(texts)})).collect()
    assert len(links) >= 10 and {r["doc_id"]: r["component_id"] for r in found} == components(range(len(sets)), links)


@pytest.mark.parametrize("weight", [1 << 20, 4000])
def test_remaining_links_join_members_across_blocks(spark, monkeypatch, weight):
    monkeypatch.setattr(near_duplicates, "BLOCK_WEIGHT", weight)
    texts = {k: " ".join(words(k // 2, 50)) + f" {k}" for k in range(20)} | {k: " ".join(words(99, 50)) for k in range(20, 30)}
    rows = [(bucket, k, 47, min(k, 20)) for bucket in (1, 2) for k in texts]
    members = spark.createDataFrame(rows, "bucket bigint, id bigint, n_shingles bigint, component bigint")
    found = near_duplicates.remaining_links(members, frame(spark, texts).select(F.col("doc_id").alias("id"), "text"), 5, 80).collect()
    assert sorted((min(r), max(r)) for r in found) == [(k, k + 1) for k in range(0, 20, 2)]


def test_repeated_passages_go_and_short_formulas_stay(spark):
    passage = " ".join(words(1, 20)) + ". " + " ".join(words(2, 20)) + ". " + " ".join(words(3, 15)) + "."
    texts = {1: "Start. " + passage + " All rights reserved.", 2: "Other words here. " + passage + " All rights reserved.",
             3: "All rights reserved.", 4: None, 5: "", 6: "Own text. All rights reserved.", 7: passage}
    found = {r["doc_id"]: r for r in remove_repeated_passages(frame(spark, texts)).collect()}
    assert {k: found[k]["text"] for k in (1, 3, 4, 5, 6)} == {k: texts[k] for k in (1, 3, 4, 5, 6)}
    assert words(2, 20)[0] not in found[2]["text"] and found[2]["text"].startswith("Other words here. ")
    assert found[7]["text"] == "" and found[7]["id"] == "x"
    for k in (2, 7):
        [cut] = found[k]["removed"]
        assert passage in texts[k][cut["start"]:cut["start"] + cut["length"]] and cut["kept_doc_id"] == 1


def test_repeated_passages_may_start_and_end_at_any_word(spark):
    passage = " ".join(words(1, 20)) + ". " + " ".join(words(2, 31))
    texts = {1: "Zero " + passage + " one two. Three.", 2: "Own start " + passage + " own end.",
             3: "Mine " + passage + " one two. Short. Answer."}
    found = {r["doc_id"]: r for r in remove_repeated_passages(frame(spark, texts)).collect()}
    assert {k: r["text"] for k, r in found.items()} == {1: texts[1], 2: "Own start own end.", 3: "Mine Short. Answer."}
    assert [r["kept_doc_id"] for r in found[2]["removed"]] == [1]


def test_short_sentences_of_its_own_stay_after_a_repeated_passage(spark):
    passage = " ".join(words(1, 20)) + ". " + " ".join(words(2, 20)) + ". "
    texts = {1: passage + "Other words follow here.", 2: passage + "Thin. By."}
    found = {r["doc_id"]: r["text"] for r in remove_repeated_passages(frame(spark, texts)).collect()}
    assert found == {1: texts[1], 2: "Thin. By."}


def test_benchmark_overlaps_survive_replaced_words(spark):
    item = words(5, 30)
    changed = [w if i % 11 != 5 else "replaced" for i, w in enumerate(item)]
    texts = {1: " ".join(words(6, 50) + item + words(7, 9)), 2: " ".join(words(8, 5) + changed), 3: " ".join(words(9, 200)),
             4: None, 5: "", 6: " ".join(item[:9]), 7: " ".join(item)}
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short"), (4, "")], "item_id bigint, text string")
    found = {r["doc_id"]: r for r in benchmark_overlaps(frame(spark, texts), benchmark).collect()}
    assert set(found) == {1, 2, 7} and {r["item_id"] for r in found.values()} == {1}
    assert (found[1]["doc_word"], found[1]["n_words"], found[1]["n_equal"]) == (50, 30, 30)
    # The last replaced word costs as much as the two words after it are worth.
    assert (found[2]["n_words"], found[2]["n_equal"]) == (27, 25)
    assert benchmark_overlaps(frame(spark, texts), benchmark.where("false")).count() == 0


@pytest.mark.parametrize("same", [0, 150])
def test_shards_have_equal_bytes_and_gapless_slots(spark, same):
    texts = {k: "same text" if k < same else "ü" * random.Random(k).randint(0, 400) for k in range(400)} | {400: None}
    rows = shard_documents(frame(spark, texts), 5).collect()
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in rows} == {
        k: (len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for k, t in texts.items()}
    shards = {n: [r for r in rows if r["shard"] == n] for n in range(5)}
    assert all(sorted(r["slot"] for r in own) == list(range(len(own))) for own in shards.values())
    sizes = [sum(r["size"] for r in own) for own in shards.values()]
    assert max(sizes) - min(sizes) <= 2 * max(r["size"] for r in rows)


def test_every_row_gets_a_slot_when_many_texts_outgrow_a_range(spark):
    rng = random.Random(1)
    texts = {k: f"1 {k} " + "x" * (rng.randint(20_000, 30_000) if k % 100 == 0 else rng.randint(0, 400)) for k in range(3000)}
    rows = shard_documents(frame(spark, texts), 40).collect()
    assert sorted(r["doc_id"] for r in rows) == list(texts)
    places = sorted((r["shard"], r["slot"]) for r in rows)
    assert all(b in ((a[0], a[1] + 1), (b[0], 0)) for a, b in itertools.pairwise(places)) and places[0][1] == 0


def test_empty_tables_give_empty_results(spark):
    empty = spark.createDataFrame([], DOCS)
    for job in (near_duplicate_groups, remove_repeated_passages, shard_documents):
        assert job(empty).collect() == []
