"""The corpus operators against plain versions of themselves on small rows,
with null, empty, repeated and very long texts among them."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sift.llm import chats, contamination, language, nearest, packing, personal_data, repeated_text, shards, similar_sets, toxicity
from tests.conftest import data_root

WORDS = [a + b for a in "ba ke li mo nu pra sto".split() for b in "ron vel tis gam dor".split()]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts: copies, near copies, shared passages, and odd ones."""
    rng = random.Random(4)
    base = [prose(rng, rng.randint(1, 300)) for _ in range(40)]
    near = []
    for text in base[:15]:
        words = text.split()
        words[rng.randrange(len(words))] = "Changed"
        near.append(" ".join(words))
    shared = prose(rng, 90)
    passages = [f"{prose(rng, 30)} {shared} {prose(rng, 20)}" for _ in range(4)]
    odd = [None, "", " \n\t", "one", "one TWO", "One two", "é ü", "ab" * 900, prose(rng, 30_000), "x" * 399, "x" * 401]
    return base + base[:6] + near + passages + odd


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i * 3, t, "extra", 1.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, node string, signature double").repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string, source string, toxic int")


def _shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


@pytest.mark.parametrize(("percent", "width"), [(90, 3), (80, 5), (60, 1)])
def test_near_duplicate_groups_are_those_of_all_pairs(documents, texts, percent, width):
    sets = {i * 3: _shingles(t, width) for i, t in enumerate(texts)}
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = similar_sets.near_duplicate_groups(documents, percent, width).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(i, len(s), group[i]) for i, s in sets.items()}


def test_documents_that_quote_one_passage_are_not_compared(spark, monkeypatch):
    """Made-up words: a third of each text is the same, and only one text has an edited copy."""
    compared, linked = [], similar_sets._linked

    def counting(pairs, *rest):
        compared.append(pairs.count())
        return linked(pairs, *rest)

    monkeypatch.setattr(similar_sets, "_linked", counting)
    passage = " ".join(f"quoted{i}" for i in range(350))
    rows = [(d, " ".join(f"own{d}x{i}" for i in range(650)) + " " + passage) for d in range(40)]
    rows.append((40, rows[7][1].replace("own7x300 ", "edited ")))
    found = similar_sets.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {d: 7 if d == 40 else d for d in range(41)}
    assert sum(compared) == 1


def test_repeated_text_is_what_a_plain_count_finds(documents, texts):
    plain = [(t or "").encode() for t in texts]
    starts = Counter(t[i : i + 400] for t in plain for i in range(len(t) - 399))
    for row in repeated_text.remove_repeated_text(documents).collect():
        text = plain[row.doc_id // 3]
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 399):
            if starts[text[i : i + 400]] > 1:
                gone[i : i + 400] = True
        assert row.n_bytes == len(text)
        assert bytes(row.kept) == np.frombuffer(text, np.uint8)[~gone].tobytes()
        assert sum(b - a for a, b in row.removed) == gone.sum()


def test_cover_meets_every_distance():
    distances = Counter((a - b) % repeated_text.PERIOD for a in repeated_text.COVER for b in repeated_text.COVER if a != b)
    assert sorted(distances) == list(range(1, repeated_text.PERIOD)) and set(distances.values()) == {1}


def test_packing_keeps_every_token_in_its_place(documents, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    pieces = packing.pack(documents, path, window=256).collect()
    parts: dict[int, list] = {}
    filled: dict[int, list] = {}
    for p in pieces:
        parts.setdefault(p.doc_id, []).append((p.start, bytes(p.ids)))
        filled.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for i, text in enumerate(texts):
        want = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert b"".join(ids for _, ids in sorted(parts[i * 3])) == np.array(want, "<u4").tobytes()
    for spans in filled.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 256 and end & (end - 1) == 0


def test_packing_fills_a_window_by_the_seeds_own_ranking():
    # Each document shares a run of the seed's 60 terms, the later ones a longer run.
    seed = np.arange(60)
    documents = [seed, *(np.concatenate([seed[:n], np.full(60 - n, 100 + n)]) for n in range(1, 41))]
    found = list(packing.Shard(documents, np.ones(1 << 16)).order(documents, 60 * 30, 60 * 30))
    assert found[:30] == [0, *range(40, 11, -1)]
    assert sorted(found) == list(range(41))


def test_common_and_rare_terms_both_count_for_neighbours():
    rng = np.random.default_rng(5)
    documents = [np.unique(np.concatenate([np.arange(k % 7 + 1), rng.integers(50, 400, 9)])) for k in range(60)]
    rarity = rng.random(1 << 16)
    shard = packing.Shard(documents, rarity)
    assert 0 < len(shard.common) < len(np.unique(np.concatenate(documents)))
    shard.unused[3] = False
    mean = np.mean([len(d) for d in documents])
    score = [sum(packing._weights(rarity[t], 1, len(d) / mean) for t in np.intersect1d(d, documents[3])) for d in documents]
    score[3] = 0
    assert shard.neighbours(3) == sorted(np.flatnonzero(score).tolist(), key=lambda k: -score[k])


def test_related_documents_are_dealt_side_by_side():
    # Three topics of 30 common tokens; each document also has a rare token of its own.
    rarity = np.full(1 << 16, 5.0)
    rarity[:90] = 2 + np.arange(90) / 100
    rows = [np.array([*range(30 * (i % 3), 30 * (i % 3) + 30), 1000 + 7919 * i % 5000], "<u2") for i in range(60)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(60)), "ids": [r.tobytes() for r in rows]})
    keys = next(packing._telling_tokens(rarity, 31.0)([batch]))["tokens"].to_pylist()
    topics = [i % 3 for i in sorted(range(60), key=keys.__getitem__)]
    assert sum(a != b for a, b in zip(topics, topics[1:])) == 2


@pytest.mark.parametrize("rows", [0, 5, 700])
def test_top_products_are_those_of_all_pairs(spark, rows):
    rng = np.random.default_rng(rows)
    vectors = [rng.normal(size=8).round(2).tolist() for _ in range(rows)] + [[0.5] * 8] * (rows // 2)
    bad = [None, [1.0, None], [float("nan")] * 8, [float("inf")] * 8] if rows else []
    table = spark.createDataFrame(list(enumerate(vectors + bad)), "vec_id long, embedding array<float>")
    whole = np.floor(np.array(vectors, np.float32).reshape(-1, 8).astype(float) * 64).astype(int)
    want = set()
    for q in range(0, len(vectors), 20):
        scores = whole @ whole[q]
        best = sorted((-s, i) for i, s in enumerate(scores.tolist()) if i != q)[:20]
        want |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(best)}
    found = nearest.top_inner_products(nearest.quantised(table), F.col("vec_id") % 20 == 0).collect()
    assert {tuple(r) for r in found} == want


def test_shards_hold_the_mixture(spark):
    sources = ["hot"] * 4000 + ["a"] * 1000 + ["b"] * 80 + [None] * 400
    rows = spark.createDataFrame([(i, s, "kept") for i, s in enumerate(sources)], "doc_id long, source string, bucket string")
    found = shards.stratified_shards(rows, shards=8).collect()
    assert sorted(r.doc_id for r in found) == list(range(len(sources)))
    for k in range(8):
        own = [r for r in found if r.shard == k]
        assert sorted(r.slot for r in own) == list(range(len(sources) // 8))
        for source, n in Counter(sources).items():
            assert abs(sum(r.source == source for r in own) - n / 8) <= 2


def test_personal_data_follows_the_plain_patterns():
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    fine = {
        "email": lambda s: True,
        "ip": lambda s: all(int(p) <= 255 for p in s.split(".")),
        "phone": lambda s: 10 <= len(re.sub(r"\D", "", s)) <= 15,
    }
    rng = random.Random(2)
    for alphabet in ("01 .-+()a@", "1.@-ab+", "0123456789. +(é@x"):
        for _ in range(4000):
            text = "".join(rng.choices(alphabet, k=rng.randint(0, 45)))
            want = {(k, *m.span()) for k, p in patterns.items() for m in re.finditer(p, text) if fine[k](m[0])}
            assert {s for s in personal_data.find_spans(text) if s[0] in patterns} == want


def test_personal_data_is_masked_and_cued_values_found(spark):
    # Invented values: the card number is a published test number.
    text = "é mail a.b@c.org, card 4111 1111 1111 1111; token = \"0a1b2c3d4e5f6a7b8c9d\" https://me:pw@host/x"
    rows = spark.createDataFrame([(1, text, "x"), (2, None, None), (3, "", "")], "doc_id long, text string, spans string")
    found = {r.doc_id: r for r in personal_data.find_personal_data(rows, masked=True).collect()}
    assert found[1].text == 'é mail [EMAIL], card [CARD]; token = "[SECRET]" https://[LOGIN]/x'
    assert found[2].text is None and found[2].spans == [] and found[3].text == ""


def test_cued_values_are_read_to_their_ends():
    # Invented values.
    key, gap = "0a1B" * 500, " " * 300
    assert personal_data.find_spans(f"token={key} end") == [("secret", 6, 2006)]
    assert personal_data.find_spans(f"token{gap}={gap}{key}") == [("secret", 606, 2606)]
    assert personal_data.find_spans(f"x://me:{'pw' * 1000}@host/") == [("login", 4, 2012)]
    assert personal_data.find_spans(f"x://{'me' * 1000}:pw@host/") == [("login", 4, 2012)]
    # Announcing words within a secret: their values may still reach beyond it.
    assert personal_data.find_spans("token=a1" * 50_000) == [("secret", 6, 400_000)]
    assert personal_data.find_spans("token=0a1b2c3d4e5faccount=AB CD EF GH 1") == [("secret", 6, 28), ("account", 26, 39)]


def test_benchmark_passages_are_found_with_edits(spark):
    rng = random.Random(8)
    items = [prose(rng, 40) for _ in range(6)]
    edited = items[1].replace("ron", "rom", 2)
    texts = [f"{prose(rng, 50)} {items[0].upper()}! {prose(rng, 9)}", f"Start. {edited}", prose(rng, 400), None, "", items[2][:60]]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (10, "short"), (0, items[0])], "item_id long, text string")
    found = contamination.find_contamination(documents, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (1, 1)}
    assert next(r for r in found if r.doc_id == 0).edits == 0


def test_benchmark_passages_are_found_wherever_they_start(spark):
    rng = random.Random(9)
    items = [prose(rng, 250)[:1000], prose(rng, 90)[:300]]
    places = [(k, i, i + n) for k, n in ((0, 200), (1, 220)) for i in range(len(items[k]) - n + 1)]
    before, after = f"{prose(rng, 5)}. ", f" {prose(rng, 5)}"
    texts = []
    for k, a, b in places:
        texts.append(before + items[k][a:b] + after)
        # Ten edits: bytes replaced, left out and put in.
        texts.append(f"{before}{items[k][a:a + 60]}zzzz{items[k][a + 64:a + 120]}{items[k][a + 123:a + 150]}qqq{items[k][a + 150:b]}{after}")
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {r.doc_id: r for r in contamination.find_contamination(documents, benchmark).collect()}
    assert {i: r.item_id for i, r in found.items()} == {i: places[i // 2][0] for i in range(len(texts))}
    assert all(r.edits == 0 if i % 2 == 0 else 0 < r.edits <= 10 for i, r in found.items())


def test_only_maximal_conversations_are_rendered(spark):
    # Made-up chat turns; conversation 2 continues 1, 4 repeats 3, and 5 differs in a role.
    said = {1: "a b", 2: "a b c", 3: "x y", 4: "x y", 5: "a b", 6: "b"}
    rows = [(c, t, "user" if t % 2 == (c == 5) else "assistant", w, c) for c, ws in said.items() for t, w in enumerate(ws.split())]
    rows += [rows[0], (7, None, None, None, 0), (7, 600, "user", "<|end|>", 0), (None, 1, "user", "lost", 0)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, position long")
    found = {r.conv_id: r for r in chats.render(chats.maximal_conversations(turns)).collect()}
    assert set(found) == {2, 3, 5, 6, 7}
    assert found[2].text == "<|user|>\na\n<|end|>\n<|assistant|>\nb\n<|end|>\n<|user|>\nc\n<|end|>\n"
    assert found[7].text == "<|unknown|>\n\n<|end|>\n<|user|>\n< |end|>\n<|end|>\n"


def test_language_is_told_on_held_out_documents(spark, tables_medium):
    documents = spark.read.parquet(f"{tables_medium}/documents.parquet").select("doc_id", "text", "lang")
    model = language.train(documents.where("doc_id % 5 != 0"), per_language=100)
    odd = spark.createDataFrame([(-1, None, None), (-2, "12 34", None)], documents.schema)
    found = language.identify(documents.where("doc_id % 5 = 0").union(odd), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in found if r.doc_id >= 0]) > 0.97
    assert {(r.lang_pred, r.rejected) for r in found if r.doc_id < 0} == {("und", True)}


def test_toxicity_is_told_on_held_out_documents(spark):
    tables = os.path.join(data_root(), "sf0.1")
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    model = toxicity.train(documents.join(labels, "doc_id").where("doc_id % 5 != 0"))
    found = toxicity.score_toxicity(documents.where("doc_id % 5 = 0"), model).join(labels, "doc_id").collect()
    assert np.mean([(r.score >= 0.5) == r.toxic for r in found]) > 0.95


def test_segments_are_maximal():
    scores = np.array([1.0, -5, 2, -1, 3, -9, 4])
    assert sorted(toxicity.segments(scores, 0.5)) == [(0, 1, 1.0), (2, 5, 4.0), (6, 7, 4.0)]


def test_empty_tables_give_empty_results(nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    turns = nothing.selectExpr("doc_id conv_id", "doc_id turn", "lang role", "text")
    results = [
        similar_sets.near_duplicate_groups(nothing),
        repeated_text.remove_repeated_text(nothing),
        packing.pack(nothing, path),
        shards.stratified_shards(nothing.select("doc_id", "source")),
        personal_data.find_personal_data(nothing),
        contamination.find_contamination(nothing, nothing.selectExpr("doc_id item_id", "text")),
        chats.render(chats.maximal_conversations(turns)),
        language.identify(nothing, language.train(nothing)),
        toxicity.score_toxicity(nothing, toxicity.train(nothing)),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_hashes_name_texts(spark, tables_medium):
    from sift.llm import jobs

    row = jobs.personal_data_spans(spark, tables_medium).where("n_email > 0").first()
    base = [s for s in row.spans.split(",") if s.split(":")[0] in personal_data.BASE_KINDS]
    assert row.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()


def _edits(passage: str, text: str) -> int:
    """Fewest edits between a passage and any stretch of a text, by the plain recurrence."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(passage, 1):
        above, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(above[j - 1] + (a != b), above[j] + 1, row[-1] + 1))
    return min(row)


def test_leaks_are_those_of_the_plain_edit_distance(spark):
    """Texts that hold copies of items with more and more edits, and unrelated ones."""
    rng = random.Random(6)
    letters = "abcdefgh "
    items = [" ".join("".join(rng.choices(letters[:8], k=rng.randint(2, 8))) for _ in range(12)) for _ in range(6)]
    texts = []
    for k in range(60):
        copy = list(rng.choice(items))
        for _ in range(k // 6):
            at = rng.randrange(len(copy))
            copy[at : at + 1] = rng.choice(["", "x", copy[at] + "z"])
        texts.append(f"{prose(rng, 3)} {''.join(copy)} {prose(rng, 3)}")
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(items)], "item_id long, text string, edits string, start int")
    found = {(r.doc_id, r.item_id): r.edits for r in contamination.find_contamination(documents, benchmark).collect()}
    plain = lambda t: " ".join(t.split())
    expected = {}
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            allowed = min(len(plain(item)) * 7 // 100, (len(plain(item)) - 20) // 10)
            if (edits := _edits(plain(item), plain(text))) <= allowed:
                expected[d, i] = edits
    assert found == expected and len(found) > 20


def test_repetitive_texts_take_bounded_memory():
    """A million equal letters, and other repetitions, against an item of such letters."""
    import tracemalloc

    items = [(1, "a" * 200), (2, "0 " * 150), (3, "a question " + "a" * 120 + " with an end")]
    texts = ["a" * 1_000_000, "x " + "0 " * 300_000, "so a question " + "a" * 120 + " with an end " + "a" * 90_000, "a" * 180, "b" * 500_000]
    index = contamination.Items.of(items, 200, 7)
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], ["doc_id", "text"])
    tracemalloc.start()
    found = [r for b in contamination._search(index)([batch]) for r in b.to_pylist()]
    assert tracemalloc.get_traced_memory()[1] < 500e6
    tracemalloc.stop()
    best = {}
    for r in found:
        key = r["doc_id"], r["item_id"]
        best[key] = min(best.get(key, (99,)), (r["edits"], r["start"], r["stop"]))
    assert best[0, 1] == (0, 0, 200) and best[1, 2] == (0, 1, 201) and best[2, 3] == (0, 3, 146)
    assert best[2, 1][0] == 0 and {d for d, _ in best} == {0, 1, 2}


def test_short_items_match_unchanged_and_as_words(spark):
    items = [(1, "长城有多长?"), (2, "what is 7 x 8"), (3, "too few")]
    texts = ["问:长城有多长？", "So: What is 7 x 8?", "somewhat is 7 x 8", "what is 7 x 80", "what is 7 y 8", "too few", None]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = contamination.find_contamination(documents, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(0, 1), (1, 2)]


def test_long_conversations_are_one_text(spark):
    """A made-up conversation of 700 turns."""
    rows = [(1, t, "user", f"t{t}") for t in range(700)]
    found = chats.render(chats.maximal_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))).collect()
    assert [(r.conv_id, r.n_turns) for r in found] == [(1, 700)]
    assert re.findall(r"t\d+", found[0].text) == [f"t{t}" for t in range(700)]


def test_shards_keep_columns_of_any_name(spark):
    rows = spark.createDataFrame([(i, "a", 5, 6, 7, 8) for i in range(20)], "doc_id long, source string, _rank int, shard int, slot int, `a.b` int")
    found = shards.stratified_shards(rows, shards=2)
    assert found.columns == ["doc_id", "source", "_rank", "a.b", "shard", "slot"]
    assert {(r["_rank"], r["a.b"]) for r in found.collect()} == {(5, 8)}


def test_segments_in_one_pass_are_those_of_repeated_search():
    rng = np.random.default_rng(1)
    for _ in range(300):
        scores = rng.normal(-0.2, 1, rng.integers(0, 60))
        expected, open_ = [], [(0, len(scores))]
        while open_:
            a, b = open_.pop()
            spans = [(scores[i:j].sum(), i, j) for i in range(a, b) for j in range(i + 1, b + 1)]
            best, i, j = max(spans, default=(0, 0, 0))
            if best > 0.5:
                expected.append((i, j))
                open_ += [(a, i), (j, b)]
        assert sorted((a, b) for a, b, _ in toxicity.segments(scores, 0.5)) == sorted(expected)
