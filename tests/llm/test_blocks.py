import numpy as np
import pyarrow as pa

from tests.llm.texts import ODD, invented
from tidemark.llm.blocks import pack, pack_texts, unpack, unpack_texts


def test_counts_take_less_than_half_a_byte_each():
    counts = np.random.default_rng(0).choice([1, 1, 1, 1, 1, 2, 3], 20_000)
    packed = pack(counts)
    assert len(packed) < len(counts) / 2
    assert (unpack(packed, np.int64) == counts).all()
    assert len(unpack(pack(counts[:0]), np.int64)) == 0


def test_sorted_codes_take_less_than_six_bytes_each():
    codes = np.sort(np.random.default_rng(0).integers(0, 2**64 // 50, 20_000, np.uint64))
    assert len(pack(codes)) < 6 * len(codes)
    for own in (codes, codes[::-1].copy(), codes[:1], codes[:0]):
        assert (unpack(pack(own), np.uint64) == own).all()


def test_texts_come_back_whole_and_take_less_room():
    texts = [*invented(300), *ODD]
    rows = pa.record_batch({"block": np.arange(len(texts)) % 3, "doc_id": np.arange(len(texts)),
                            "text": texts, "learn": [None, True, False, True, True] * (len(texts) // 5)})
    packed = pa.Table.from_batches(pack_texts(iter([rows[:100], rows[100:]])))
    assert packed.num_rows == 6
    assert sum(len(x.as_py()) for x in packed["text"]) < sum(len((t or "").encode()) for t in texts) / 2
    for block in range(3):
        back = unpack_texts(packed.filter(pa.compute.equal(packed["block"], block)))
        own = slice(block, None, 3)
        assert back["text"].to_pylist() == [t or "" for t in texts[own]]
        assert back["doc_id"].to_pylist() == rows["doc_id"].to_pylist()[own]
        assert back["learn"].to_pylist() == rows["learn"].to_pylist()[own]
