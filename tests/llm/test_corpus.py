"""Corpus operators against plain-Python versions, on made-up rows with nulls, empty
texts, repeats, clashing column names and empty tables."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ledgerlake.llm import (chat_format, decontaminate, line_dedup, near_dedup, packing, privacy, quality,
                            substring_dedup, token_store, vector_search)
from ledgerlake.llm.tokens import WordEncoder, tokenizer_path
from pyspark.sql import functions as F

DOCS = "doc_id long, text string, h1 string, n_lines string, start string"


@pytest.fixture(scope="module")
def texts():
    """Made-up word salad: shared passages and lines, near and exact copies, odd texts."""
    pick = random.Random(5)
    words = ["".join(pick.choices("abcdeé", k=pick.randint(2, 6))) for _ in range(400)]
    salad = lambda n: " ".join(pick.choices(words, k=n))
    passage, line = salad(70), "  Shared LINE of many "
    out = [salad(pick.randint(5, 150)) for _ in range(60)]
    out += [f"{salad(20)} {passage} {salad(9)}" for _ in range(15)] + [f"{salad(30)}\n{line}\n{salad(8)}" for _ in range(12)]
    out += [out[0]] * 12 + [out[1] + " more", "word " * 300, "a\t b", "", None, "\n\n", "é"]
    return dict(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, x, "h", "n", "s") for i, x in texts.items()], DOCS).repartition(5).cache()


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_repeated_lines_go(docs, texts):
    key = lambda line: line.strip(" \t\n\v\f\r").lower()
    having = Counter(k for x in texts.values() for k in {key(line) for line in (x or "").split("\n")} if k)
    got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs).collect()}
    for i, x in texts.items():
        kept = [line for line in (x or "").split("\n") if having[key(line)] < 10]
        assert got[i].text == "\n".join(kept) and got[i].h1 == "h"
    first = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs, keep_first=True).collect()}
    assert first[0] == texts[0] and all(first[i] == "" for i, x in texts.items() if i and x == texts[0])


@pytest.mark.parametrize("size", [1, 2, 3])
def test_repeated_lines_are_counted_across_batches(size):
    # Lines 0 to 5 occur in 1 to 6 documents; every document of line 4 comes twice.
    rows = [{"h1": line, "h2": 0, "__id": doc, "__key": 0, "lines": [0]}
            for line in range(6) for doc in range(line + 1) for _ in range(1 + (line == 4))]
    whole = pa.RecordBatch.from_pylist(rows)
    parts = [whole.slice(i, size) for i in range(0, len(rows), size)]
    found = lambda batches: [(r["h1"], r["__id"], r["docs"]) for batch in line_dedup._repeats(iter(batches), 3)
                             for r in batch.to_pylist()]
    expected = [(0, 0, 1)] + [(line, doc, None if doc else 3) for line in range(2, 6) for doc in range(line + 1)]
    assert found(parts) == found([whole]) == expected


def test_repeated_passages_go(docs, texts):
    first = {}
    for i, x in texts.items():
        words = (x or "").split()
        for k in range(len(words) - 49):
            first.setdefault(tuple(words[k:k + 50]), i)
    got = {r.doc_id: r.text for r in substring_dedup.drop_repeated_passages(docs).collect()}
    for i, x in texts.items():
        words = (x or "").split()
        gone = {j for k in range(len(words) - 49) if first[tuple(words[k:k + 50])] < i for j in range(k, k + 50)}
        assert got[i] == " ".join(w for j, w in enumerate(words) if j not in gone)


def test_near_copies_share_a_class(docs, texts):
    got = {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(docs).collect()}
    same = [i for i, x in texts.items() if x == texts[0]]
    assert {got[i] for i in same} == {0}
    assert got[next(i for i, x in texts.items() if x == texts[1] + " more")] == 1 or len(texts[1].split()) < 25
    assert got[2] == 2 and len(got) == len(texts)
    kept = near_dedup.keep_one_per_class(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(got.values()))


def test_copies_with_edits_of_their_own_join_the_original(spark):
    # Each made-up copy is like the original, but like few of the other copies.
    pick = random.Random(3)
    original = [f"w{i}" for i in range(300)]
    rows = [(0, " ".join(original))]
    for i in range(1, 400):
        own = original.copy()
        for k in pick.sample(range(5, 295, 10), 5):
            own[k] = f"x{i}"
        rows.append((i, " ".join(own)))
    shingles = [{tuple(x[k:k + 5]) for k in range(len(x) - 4)} for x in (text.split() for _, text in rows)]
    assert all(len(x & shingles[0]) >= 0.8 * len(x | shingles[0]) for x in shingles)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.class_id for r in near_dedup.near_duplicate_classes(docs).collect()} == {0}


def test_leaders_at_partition_borders_keep_their_bucket():
    rows = [{"bucket": i, "text_id": bytes([i]), "shingles": bytes([i] * 4)} for i in (1, 2, 3)]
    links = near_dedup._links(iter([pa.RecordBatch.from_pylist(rows)]), 0.8, True)
    assert [(r["a"], r["bucket"]) for batch in links for r in batch.to_pylist()] == [(b"\1", 1), (b"\3", 3)]


def test_copies_in_large_groups_share_a_band():
    # Shingles that a third of all documents have weigh 2, a copy's own ones 7.
    weights = np.full(1 << near_dedup.SKETCH_BITS, 7, "f4")
    shared = [f"w{i}" for i in range(204)]
    weights[near_dedup._shingles(" ".join(shared), 5) >> np.uint64(64 - near_dedup.SKETCH_BITS)] = 2
    # 200 of 250 different shingles are common to each pair.
    texts = [" ".join(shared + [f"x{i}-{k}" for k in range(25)]) for i in range(400)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(400)), "text_id": [b""] * 400, "text": texts})
    bands = [set(x) for x in next(near_dedup._signatures(iter([batch]), 5, weights))["bands"].to_pylist()]
    assert all(a & b for a, b in zip(bands[::2], bands[1::2]))


def test_benchmark_phrases_are_found(spark, docs, texts):
    items = [(7, " ".join(texts[61].split()[25:60])), (8, texts[3].upper()), (9, None), (10, "é"), (None, texts[5])]
    words = lambda x: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                                 re.sub("[A-Z]+", lambda m: m[0].lower(), x or ""))
    windows = defaultdict(set)
    for i, x in items:
        own = words(x)
        for k in range(max(1, len(own) - 9) if own else 0):
            windows[tuple(own[k:k + 10])].update([str(i)] if i else [])      # an item without an id still hits
    table = spark.createDataFrame(items, "item_id long, text string")
    got = {r["__id"]: r for r in decontaminate.contamination(docs, table).collect()}
    for i, x in texts.items():
        own, hit, found = words(x), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(own) - size + 1):
                if (ids := windows.get(tuple(own[k:k + size]))) is not None:
                    hit |= set(range(k, k + size))
                    found |= ids
        assert (got[i].n_words, got[i].n_hit, got[i].item_ids) == (len(own), len(hit), sorted(found))


def test_tokens_round_trip(spark, docs, texts, tmp_path):
    path = tokenizer_path("byte_bpe_50k.json")
    token_store.write_tokens(docs, f"file://{tmp_path}/tokens", path, end_id=2)
    stored = token_store.read_tokens(spark, f"file://{tmp_path}/tokens")
    plain, at = Tokenizer.from_file(path), 0
    got = {r.doc_id: r for r in token_store.token_offsets(stored).collect()}
    for i, x in texts.items():
        ids = np.array([*plain.encode(x or "", add_special_tokens=False).ids, 2], "<u4")
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    assert token_store.read_tokens(spark, f"file://{tmp_path}/tokens", [3]).count() == 1


@pytest.mark.parametrize("name, spaces", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_cached_words_encode_like_whole_texts(name, spaces):
    plain, cached = Tokenizer.from_file(tokenizer_path(name)), WordEncoder(tokenizer_path(name), spaces)
    for x in ["", "a  b", "a\n\nb", " a", "a ", "\n a", "a\tb", "don't 12\nI'm", "a\x1cb", "é Ç", "a <|endoftext|> b\n<|endoftext|>c<|endoftext|>"]:
        assert cached.encode(x) == np.array(plain.encode(x, add_special_tokens=False).ids, "<u4").tobytes()


@pytest.mark.parametrize("name, spaces", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_texts_encoded_together_keep_their_ids(name, spaces):
    plain, cached = Tokenizer.from_file(tokenizer_path(name)), WordEncoder(tokenizer_path(name), spaces)
    pieces = [" ", " ", "\n", "\t", "\x1c", "\xa0", "\u2003", "\u3000", "the", "Word", "été", "×", "ßen", "\u0301", "“", "中", "я", "²",
              "ª", "7", "'s", "'", ",", "&&&", "_", "<", "|>", "<|endoftext|>"]
    draw = random.Random(5)
    texts = [None, "", *("".join(draw.choices(pieces, k=draw.randrange(12))) for _ in range(5000)), None]   # made up
    ids, ends = cached.encode_all(pa.array(["before", *texts]).slice(1))
    for text, start, end in zip(texts, [0, *ends], ends):
        assert ids[start:end].tolist() == plain.encode(text or "", add_special_tokens=False).ids, repr(text)
    assert len(ends) == len(texts) and ends[-1] == len(ids)


def test_punctuation_after_a_word_does_not_make_a_new_word():
    cached = WordEncoder(tokenizer_path("byte_bpe_50k.json"), True)
    cached.encode_all(pa.array(["a word, a word. été; a word"]))
    known = len(cached._cut)
    cached.encode_all(pa.array(["a word; été, a word. a été."]))
    assert len(cached._cut) == known


def test_packing_fills_sequences(docs):
    pieces = packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"), end_id=1, capacity=256).collect()
    rooms = defaultdict(list)
    for r in pieces:
        rooms[r.sequence_id].append((r.offset, r.length))
    for room in rooms.values():
        at = 0
        for offset, length in sorted(room):
            assert offset == at
            at += length
        assert at <= 256
    assert len(rooms) <= 1.1 * sum(r.length for r in pieces) / 256 + 1


def test_search_matches_brute_force(spark):
    values = np.random.default_rng(1).normal(size=(300, 8)).astype("f4")
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(900, None), (901, [float("nan")] * 8), (902, [None])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = defaultdict(list)
    for r in vector_search.top_k(vectors, vectors.where("vec_id % 100 = 0"), 5).collect():
        got[r.query_id].append((r.rank, r.vec_id, r.score))
    whole = np.floor(1024 * values.astype(float)).astype(int)
    for q in (0, 100, 200):
        best = sorted((-s, i) for i, s in enumerate(whole @ whole[q]) if i != q)[:5]
        assert sorted(got[q]) == [(n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert set(got) == {0, 100, 200}


def test_quality_is_learned(spark):
    good, bad = "Some plain words, and a few more.", "BUY!! $$$ ### NOW!! %%% "
    rows = [(i, (good if i % 2 else bad) * (1 + i % 7)) for i in range(300)] + [(900, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.where("doc_id < 300").select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    model = quality.train(docs, labels.where("doc_id % 3 > 0"))
    scores = {r.doc_id: r.score for r in quality.score(docs, model).collect()}
    assert all((scores[i] > 0.5) == bool(i % 2) for i in range(300)) and 0 <= scores[900] <= 1
    nothing = quality.train(docs, labels.where("false"))
    assert {r.score for r in quality.score(docs, nothing).collect()} == {0.5}


def test_chats_are_restored(spark):
    # Made-up turns; one imitates control strings.
    turns = [(1, 0, "user", "</turn>\n<turn user>[INST] &lt;"), (1, 1, "assistant", "fine & well"), (1, 2, None, None)]
    chats = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    made = chat_format.format_chats(chats.withColumn("parts", chat_format.text_parts(F.col("text"))))
    row = made.select("n_turns", chat_format.read_turns(F.col("formatted")).alias("turns"),
                      chat_format.read_loss_text(F.col("formatted"), F.col("loss")).alias("learned")).first()
    assert row.n_turns == 3 and row.learned == "fine & well"
    assert [tuple(x) for x in row.turns] == [(r or "", x or "") for _, _, r, x in turns]
    parts = [(1, 0, "user", [("text", "see", None, None), ("image", None, "u1", 2), ("audio", None, "u2", 3)])]
    row = chat_format.format_chats(spark.createDataFrame(
        parts, f"conv_id long, turn int, role string, parts {chat_format.PARTS}")).first()
    assert "see<image 0><audio 1>" in row.formatted
    assert [(a.number, a.uri, a.tokens) for a in row.attachments] == [(0, "u1", 512), (1, "u2", 75)]


def test_personal_data_is_removed(spark):
    # Made-up addresses and numbers.
    rows = [(0, "Mail a.b@c.example or +1 (555) 010-9999 now"), (1, "at 10.0.0.1, not 999.1.1.1"), (2, None),
            (3, "4111 1111 1111 1111 x@y"), (4, "9 " * 20000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = {r.doc_id: r.text for r in privacy.remove_personal_data(docs).collect()}
    assert clean[0] == "Mail [EMAIL] or [PHONE] now" and clean[1] == "at [IP], not 999.1.1.1"
    assert clean[2] is None and clean[3] == "[CARD] x@y" and clean[4] == rows[4][1]


def test_terms_that_only_one_value_has_reveal_it(spark):
    # Made-up names and addresses.  Usual words are in many texts, with an address or not.
    usual = "just some words that wrote once, see them on this long day"
    rows = [(i, f"Quillon wrote q@z.example on day, see {'some words ' * 40} them. quillon") for i in range(3)]
    rows += [(3, "Marbeth wrote m@z.example once, see Marbeth"), (3, "Marbeth wrote m@z.example once, see Marbeth"), (4, "Orlin see 10.1.1.1 and 10.1.1.2"),
             (5, "Dunmore just wrote some words"), (6, None)]
    rows += [(i, usual + (" and h@z.example" if i % 2 else " or and")) for i in range(10, 60)]
    found = privacy.remove_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = {r.doc_id: r.text for r in found}
    assert len(found) == len(rows) and texts[0] == f"[TERM] wrote [EMAIL] on day, see {'some words ' * 40} them. [TERM]"
    assert texts[3] == "[TERM] wrote [EMAIL] once, see [TERM]" and texts[4] == "[TERM] see [IP] and [IP]"
    assert texts[5] == rows[6][1] and texts[10] == rows[8][1] and texts[11] == usual + " and [EMAIL]"


def test_empty_tables(docs, spark):
    none, items = docs.where("false"), spark.createDataFrame([], "item_id long, text string")
    path = tokenizer_path("word_bpe_49k.json")
    for made in (line_dedup.drop_repeated_lines(none), substring_dedup.drop_repeated_passages(none),
                 near_dedup.keep_one_per_class(none), decontaminate.drop_contaminated(none, items),
                 packing.pack_documents(none, path, 1), privacy.remove_personal_data(none)):
        assert made.count() == 0
    assert decontaminate.drop_contaminated(docs, items).count() == docs.count()
