import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from larder.llm.packing import pack_documents, plan_sequences
from larder.llm.token_files import open_token_file, read_sequence, read_token_files, write_token_files
from larder.llm.token_ids import token_ids, tokenizer_path

# Made-up texts: odd blanks, line breaks, a special token's name, nulls and repeats.
TEXTS = [None, "", " ", "a", " a", "a  b ", "x\n y", "\n\n  x\ny", "one, two. three.\nFour", "don't <|endoftext|> stop",
         "\x85 a \x1c b c", "tab\there", "ünïcode ωορδς 漢字。", "very long " * 700, "w" * 5000, "same", "same"]
DOCS = "doc_id bigint, text string, ids int"


def expected_ids(text, end_id):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [end_id]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_piecewise_ids_equal_the_librarys():
    found = [ids[bounds[i]:bounds[i + 1]].tolist() for _, ids, bounds in
             token_ids(tokenizer_path()).encode(pa.array(TEXTS)) for i in range(len(bounds) - 1)]
    assert found == [expected_ids(text, 0)[:-1] for text in TEXTS]


def test_token_files_hold_every_document_in_order(spark, scratch):
    rows = [(100 - i, text, 1) for i, text in enumerate(TEXTS)] + [(100, "repeated id", 1), (None, "no id", 1)]
    files = write_token_files(spark.createDataFrame(rows, DOCS).repartition(5), scratch, length=16)
    found = sorted(read_token_files(files).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in found] == sorted([r[0] for r in rows], key=lambda k: -1 if k is None else k)
    assert found[0]["start"] == 0
    assert all(a["start"] + a["n_tokens"] == b["start"] for a, b in zip(found, found[1:], strict=False))
    assert sorted((r["n_tokens"], r["ids_crc32"]) for r in found) == sorted(
        (len(ids), crc(ids)) for ids in (expected_ids(r[1], 0) for r in rows))


def test_a_sequence_is_read_alone(spark, scratch):
    row = write_token_files(spark.createDataFrame([(1, "one two three", 0), (2, "four", 0)], DOCS).coalesce(1),
                            scratch, length=3).orderBy("first_id").first()
    ids = expected_ids("one two three", 0)
    first, mask = read_sequence(open_token_file(row["file"]), 0)
    assert first.tolist() == ids[:3] and mask.to_pylist() == [True] * 3


def test_no_documents_give_no_files_and_no_pieces(spark, scratch):
    empty = spark.createDataFrame([], DOCS)
    assert read_token_files(write_token_files(empty, scratch)).collect() == []
    assert pack_documents(empty).collect() == []


def test_packed_pieces_are_whole_and_gapless(spark):
    rows = [(i, text, 1) for i, text in enumerate(TEXTS)] + [(3, "repeated id", 1), (3, "repeated id", 1)]
    pieces = pack_documents(spark.createDataFrame(rows, DOCS), length=32).collect()
    expected = []
    for key, text, _ in rows:
        ids = expected_ids(text, 2)
        first = (len(ids) - 1) % 32 + 1
        cuts = [0, *range(first, len(ids) + 1, 32)]
        expected += [(key, n, a, b - a, crc(ids[a:b])) for n, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
    assert sorted((r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in pieces) == sorted(expected)
    by_sequence = {}
    for r in pieces:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 32


@pytest.mark.parametrize("sizes", [range(1, 1025), range(300, 601), [1024], [513], [1, 1, 1000], range(20, 90)])
def test_plan_holds_every_piece_in_few_sequences(sizes):
    counts = {}
    for size in sizes:
        counts[size] = counts.get(size, 0) + 7
    kinds = plan_sequences(counts, 1024)
    back = {}
    for kind, n in kinds:
        assert sum(kind) <= 1024
        for size in kind:
            back[size] = back.get(size, 0) + n
    assert back == counts
    least = max(-(-sum(s * n for s, n in counts.items()) // 1024), sum(n for s, n in counts.items() if s > 512))
    assert sum(n for _, n in kinds) <= 1.06 * least + 1


def test_tokenizer_folder_comes_from_the_environment():
    assert tokenizer_path().startswith(os.environ["TOKENIZER_DIR"])
