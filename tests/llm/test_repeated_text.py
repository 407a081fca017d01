"""What the cover tells about repeated text is found once."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from sift.llm import repeated_text
from sift.llm.repeated_text import COVER_OPEN, _Chunk


def test_later_comparisons_do_not_hash_the_cover_again(monkeypatch):
    rng = random.Random(4)
    made_up = lambda n: bytes(rng.choices(range(97, 123), k=n))
    long, short = made_up(1500), made_up(450)
    texts = [made_up(700) + long, b"", long + made_up(90) + short, short, made_up(399)]
    offsets = np.cumsum([0, *map(len, texts)])
    row = {"chunk": 7, "doc_ids": np.arange(len(texts)).tobytes(), "offsets": offsets.tobytes(), "data": b"".join(texts)}

    sent = [r for batch in repeated_text._send(400, 1, 1)([pa.RecordBatch.from_pylist([row])]) for r in batch.to_pylist()]
    row["ties"] = [{"kind": r["kind"], "bucket": 0, "repeated": r["hashes"]} for r in sent if r["kind"] > COVER_OPEN]
    monkeypatch.setattr(_Chunk, "at_cover", None)
    (cut,) = repeated_text._cut(400, 1)([pa.RecordBatch.from_pylist([row])])
    assert cut["kept"].to_pylist() == [texts[0][:700], b"", texts[2][1500:1590], b"", texts[4]]
    assert cut["removed"].to_pylist() == [[[700, 2200]], [], [[0, 1500], [1590, 2040]], [[0, 450]], []]
