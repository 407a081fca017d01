"""Packing documents into training windows next to related ones.

Documents are tokenised once and dealt out by their most telling tokens, the
commonest of these first, so that related ones meet in a shard even if some of
these tokens differ. There a BM25 inverted index is built over one shard
of documents at a time. A seed document ranks all unused ones by all its terms, and
these fill the seed's window in order of their scores; the last one is cut where
the window ends, and its rest seeds the next. So every window is full, but for what is left
at the end of a task, which is cut into runs whose lengths are powers of two and
need no padding either.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sift.llm.texts import stored, text_blocks, through_python
from sift.llm.words import LOOKUP_BYTES, gathered, word_tokens

SHARD_TOKENS = 2_000_000
TASK_BYTES = 16_000_000
#: Tokens by which a document is dealt out.
TELLING = 24
#: A term is common in a shard if more than one in so many documents have it.
COMMON = 8
K1, B = 1.2, 0.75


def _tokenise(path: str, end_id: int):
    def run(batches):
        end = pa.scalar(np.array([end_id], "<u2").tobytes())
        words = word_tokens(path)
        for batch in gathered(batches):
            for start, stop, data, offsets in text_blocks(batch["text"], LOOKUP_BYTES):
                ids = pc.binary_join_element_wise(words.encode_block(data, offsets), end, b"")
                yield pa.RecordBatch.from_arrays([batch["doc_id"][start:stop], ids], ["doc_id", "ids"])

    return run


def _distinct(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ids in order, and how often each occurs."""
    ids = np.sort(ids)
    edges = np.ones(len(ids) + 1, bool)
    np.not_equal(ids[1:], ids[:-1], out=edges[1:-1])
    places = np.flatnonzero(edges)
    return ids[places[:-1]], places[1:] - places[:-1]


def _count_documents(batches):
    counts = np.zeros(1 << 16, np.int64)
    for batch in batches:
        for ids in batch["ids"]:
            counts[_distinct(np.frombuffer(ids.as_buffer(), "<u2"))[0]] += 1
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(counts[used])], ["token", "documents"])


def _weights(rarity: np.ndarray, counts: np.ndarray, length: np.ndarray | float) -> np.ndarray:
    """BM25 weights of terms; ``length`` is the document's, as a multiple of the mean."""
    return rarity * counts * (K1 + 1) / (counts + K1 * (1 - B + B * length))


def _telling_tokens(rarity: np.ndarray, mean: float):
    """The tokens of the largest weights in each document, as a key that sorts
    documents by the commonest of them, then by the next."""
    rank = np.empty(len(rarity), ">u2")
    rank[np.argsort(rarity, kind="stable")] = np.arange(len(rarity))

    def key(ids: np.ndarray) -> bytes:
        terms, counts = _distinct(ids)
        if len(terms) > TELLING:
            terms = terms[np.argpartition(-_weights(rarity[terms], counts, len(ids) / mean), TELLING)[:TELLING]]
        return np.sort(rank[terms]).tobytes()

    def run(batches):
        for batch in batches:
            keys = pa.array([key(np.frombuffer(ids.as_buffer(), "<u2")) for ids in batch["ids"]], pa.binary())
            yield pa.RecordBatch.from_arrays([keys, batch["doc_id"], batch["ids"]], ["tokens", "doc_id", "ids"])

    return run


class Shard:
    """A BM25 index over the documents of one shard, each retrieved once."""

    def __init__(self, documents: list[np.ndarray], rarity: np.ndarray):
        self.unused = np.ones(len(documents), bool)
        self.indexed = len(documents)
        self.next = 0
        lengths = np.array([len(d) for d in documents])
        found = [_distinct(d) for d in documents]
        terms = np.concatenate([t for t, _ in found])
        counts = np.concatenate([c for _, c in found])
        owners = np.repeat(np.arange(len(documents), dtype=np.int32), [len(t) for t, _ in found])
        weights = _weights(rarity[terms], counts, lengths[owners] / lengths.mean())
        self.queries = [t for t, _ in found]
        order = np.argsort(terms, kind="stable")
        self.owners, self.weights = owners[order], weights[order]
        self.starts = np.searchsorted(terms[order], np.arange((1 << 16) + 1))
        # Most of a ranking's work is on common terms. They have a weight for every document.
        self.common = {}
        for t in np.flatnonzero(np.diff(self.starts) * COMMON > len(documents)).tolist():
            span = slice(self.starts[t], self.starts[t + 1])
            self.common[t] = np.zeros(len(documents))
            self.common[t][self.owners[span]] = self.weights[span]

    def neighbours(self, seed: int) -> list[int]:
        """All unused documents that share a term with the seed, best first."""
        if 2 * self.unused.sum() < self.indexed:
            # Most of the index is of used documents by now.
            kept = self.unused[self.owners]
            self.owners, self.weights = self.owners[kept], self.weights[kept]
            self.starts = np.concatenate(([0], np.cumsum(kept)))[self.starts]
            self.indexed = int(self.unused.sum())
        scores, spans = np.zeros(len(self.unused)), [slice(0, 0)]
        for t in self.queries[seed].tolist():
            if t in self.common:
                scores += self.common[t]
            else:
                spans.append(slice(self.starts[t], self.starts[t + 1]))
        owners = np.concatenate([self.owners[s] for s in spans])
        scores += np.bincount(owners, np.concatenate([self.weights[s] for s in spans]), len(scores))
        scores *= self.unused
        found = np.flatnonzero(scores > 0)
        return found[np.argsort(-scores[found], kind="stable")].tolist()

    def any_unused(self) -> int | None:
        while self.next < len(self.unused) and not self.unused[self.next]:
            self.next += 1
        return self.next if self.next < len(self.unused) else None

    def order(self, documents: list[np.ndarray], room: int, window: int):
        """All documents in packing order; ``room`` is free in the first window."""
        ranked = iter(())
        while True:
            taken = next(ranked, None)
            seeds = taken is None
            if seeds and (taken := self.any_unused()) is None:
                return
            self.unused[taken] = False
            yield taken
            if len(documents[taken]) >= room:
                # The rest of this document seeds the next window.
                room = window - (len(documents[taken]) - room) % window
                seeds = True
            else:
                room -= len(documents[taken])
            if seeds:
                ranked = iter(self.neighbours(taken))


def _pack(rarity: np.ndarray, window: int):
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    kinds = [*[pa.int64()] * 6, pa.binary()]

    def run(batches):
        from pyspark import TaskContext

        sequence = TaskContext.get().partitionId() << 32
        filled, pending = 0, []  # pieces of the window that is being filled

        def pieces(shard):
            nonlocal sequence, filled, pending
            documents = [d for _, d in shard]
            done = []
            for k in Shard(documents, rarity).order(documents, window - filled, window):
                doc_id, ids = shard[k]
                start = 0
                while start < len(ids):
                    part = ids[start : start + window - filled]
                    pending.append((doc_id, start, len(part), len(ids), sequence, filled, part.astype("<u4").tobytes()))
                    start, filled = start + len(part), filled + len(part)
                    if filled == window:
                        done += pending
                        sequence, filled, pending = sequence + 1, 0, []
            return done

        def table(rows):
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        shard, size = [], 0
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), batch["ids"].to_pylist()):
                shard.append((doc_id, np.frombuffer(ids, "<u2")))
                size += len(ids) // 2
                if size >= SHARD_TOKENS:
                    if rows := pieces(shard):
                        yield table(rows)
                    shard, size = [], 0
        if shard and (rows := pieces(shard)):
            yield table(rows)
        if pending:
            yield table(_in_powers_of_two(pending, filled, sequence))

    return run


def _in_powers_of_two(pieces: list[tuple], filled: int, sequence: int) -> list[tuple]:
    """The pieces of an unfinished window as sequences whose lengths are powers of two."""
    out, at, size = [], 0, 1 << (filled.bit_length() - 1)
    for doc_id, start, length, total, _, _, ids in pieces:
        used = 0
        while used < length:
            take = min(length - used, size - at)
            out.append((doc_id, start + used, take, total, sequence, at, ids[4 * used : 4 * (used + take)]))
            used, at = used + take, at + take
            if at == size:
                filled -= size
                sequence, at, size = sequence + 1, 0, 1 << max(filled.bit_length() - 1, 0)
    return out


def pack(documents: DataFrame, tokenizer_path: str, window: int = 4096, end_id: int = 2) -> DataFrame:
    """Every document's tokens, cut into pieces of sequences of at most ``window``:
    doc_id, start (its place in the document), length, doc_tokens, sequence_id,
    offset (its place in the sequence) and ids (little-endian 32-bit integers).

    ``documents`` has doc_id and text; other columns are ignored. A text's tokens
    are followed by ``end_id``, so a null or empty text has that one token. The
    file at ``tokenizer_path`` must be readable on every executor.
    """
    tokens = stored(
        through_python(documents.select("doc_id", "text"), _tokenise(tokenizer_path, end_id), "doc_id long, ids binary"), "tokens"
    )
    total, size = tokens.agg(F.count("*"), F.sum(F.octet_length("ids"))).first()
    # One row for each id of the vocabulary at most.
    held = tokens.mapInArrow(_count_documents, "token int, documents long").groupBy("token").agg(F.sum("documents").alias("n")).toPandas()
    documents_with = np.zeros(1 << 16)
    documents_with[held["token"].to_numpy(int)] = held["n"]
    rarity = np.log1p((total - documents_with + 0.5) / (documents_with + 0.5))
    keyed = tokens.mapInArrow(_telling_tokens(rarity, (size or 0) / 2 / max(total, 1)), "tokens binary, doc_id long, ids binary")
    dealt = keyed.repartitionByRange((size or 0) // TASK_BYTES + 1, "tokens", "doc_id").sortWithinPartitions("tokens", "doc_id")
    return dealt.mapInArrow(
        _pack(rarity, window),
        "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary",
    )
