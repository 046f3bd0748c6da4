import tracemalloc
from collections import deque

import pyarrow as pa

from larder.llm.repeated_passages import _units
from larder.llm.token_ids import token_ids, tokenizer_path, with_encoder
from larder.llm.word_hashes import word_hashes

# Made-up texts of 16 MB in all, with many different words.
TEXTS = pa.array([" ".join(f"w{i * 331 % 99_991}x" for i in range(k, k + 2000)) for k in range(1000)])


def rise(work):
    """Most memory in bytes that Python and numpy hold at once during the work, besides what they held before."""
    tracemalloc.start()
    try:
        for _ in work():
            pass
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_hashing_words_holds_a_small_part_of_the_texts():
    assert rise(lambda: word_hashes(TEXTS)) < 32 << 20


def test_encoding_holds_half_of_the_texts_at_once():
    encoder = token_ids(tokenizer_path())
    assert max(len(bounds) for _, _, bounds in encoder.encode(TEXTS)) < 700


def test_a_worker_keeps_little_after_encoding():
    def encode(encoder, batches):
        for batch in batches:
            yield from encoder.encode(batch["text"])

    token_ids(tokenizer_path()).forget()
    tracemalloc.start()
    try:
        deque(with_encoder(tokenizer_path(), encode)(iter([pa.record_batch({"text": TEXTS})])), maxlen=0)
        assert tracemalloc.get_traced_memory()[0] < 2 << 20
    finally:
        tracemalloc.stop()


def test_repeated_passages_turn_few_texts_into_python_objects_at_once():
    class Documents:
        """Stands for a table whose single batch is handed to the job's function."""
        def select(self, *columns):
            return self

        def mapInArrow(self, work, schema):
            return work(iter([pa.record_batch({"id": pa.array(range(len(TEXTS))), "text": TEXTS})]))

    assert rise(lambda: _units(Documents(), 25, 15)) < 16 << 20
