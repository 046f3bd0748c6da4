import random

import pyarrow as pa
from tokenizers import Tokenizer

from larder.llm.token_counts import count_tokens, merge_counter
from larder.llm.token_ids import tokenizer_path

# Made-up parts of texts: odd blanks, marks, other scripts and a special token's name.
PARTS = [" ", "  ", "\n", "\t", "a", "the", "'s", "'S", "é", "漢", "。", "　", "\xa0", "\x85", "\x1c", "१", "!!", "<|endoftext|>", "<|end",
         "word", "😀", "\r\n", "​", " x", "\x00"]


def test_counts_equal_the_librarys():
    random_ = random.Random(5)
    texts = ["".join(random_.choices(PARTS, k=random_.randrange(14))) for _ in range(5000)] + ["ab" * 5000, "", "a  <|endoftext|>  b"]
    expected = Tokenizer.from_file(tokenizer_path()).encode_batch(texts, add_special_tokens=False)
    assert merge_counter(tokenizer_path()).count(pa.array(texts)).tolist() == [len(e.ids) for e in expected]


def test_every_row_is_counted(spark):
    schema = "doc_id bigint, text string, n_tokens int, n_bytes string"  # clashing names are not read
    rows = [(1, None, 1, "x"), (1, "", 1, "x"), (None, "Zürich", 1, "x"), (2, "word " * 600, 1, "x")]
    found = count_tokens(spark.createDataFrame(rows, schema).coalesce(1), limit=512).collect()
    assert [r["doc_id"] for r in found] == [1, 1, None, 2] and [r["n_bytes"] for r in found] == [0, 0, 7, 3000]
    assert [r["n_tokens"] for r in found[:2]] == [0, 0] and [r["over_limit"] for r in found] == [False, False, False, True]
    assert count_tokens(spark.createDataFrame([], schema)).collect() == []
