"""Token alignment against a plain walk over both token lists, on made-up texts."""

import hashlib
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerlake.llm import token_alignment
from ledgerlake.llm.tokens import tokenizer_path

PATHS = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
TEXTS = ["Some plain words, and more words.", "unbelievable Straßenbahnhaltestelle naïve", "  two  spaces \n\n lines\ttab", "</s><|endoftext|>",
         None, "", " ", "a▁b", "日本語 🎉 é", "x" * 5000, "word " * 3000, "Some plain words, and more words.", "\x00 \x1c!"]


def spans(pieces):
    at, out = 0, []
    for i, data in pieces:
        out.append((at, at + len(data), i))
        at += len(data)
    return out


def walk(texts):
    """Sizes, digest and links of every text, token by token."""
    first, second = Tokenizer.from_file(PATHS[0]), SentencePieceProcessor(model_file=PATHS[1])
    first.encode_special_tokens = True
    byte = token_alignment._byte_of_character()
    for text in texts:
        data = f" {text or ''}".encode()
        a = [(i, bytes(byte[c] for c in first.id_to_token(i))) for i in first.encode(f" {text}", add_special_tokens=False).ids] if text else []
        b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode())
             for i in (second.encode(text) if text else [])]
        if not text or any(b"".join(x for _, x in side) != data for side in (a, b)):
            yield (0, 0, 0, 0, ""), []
            continue
        sides = spans(a), spans(b)
        cuts = sorted(set(end for _, end, _ in sides[0]) & set(end for _, end, _ in sides[1]))
        groups = ["|".join(",".join(str(i) for start, end, i in side if before <= start and end <= cut) for side in sides)
                  for before, cut in zip([0, *cuts], cuts)] if len(data) < 4000 else None
        links, at = [], 0
        for start, end, i in sides[0]:
            while sides[1][at][1] <= start:
                at += 1
            k = at
            while k < len(b) and sides[1][k][0] < end:
                links.append((i, sides[1][k][2]))
                k += 1
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else None
        yield (len(a), len(b), len(cuts), len(links), digest), links


@pytest.mark.parametrize("limit", [token_alignment.BROADCAST_BYTES, 0])
def test_alignment_matches_a_plain_walk(spark, limit):
    docs = spark.createDataFrame([(i, x, "n") for i, x in enumerate(TEXTS)], "doc_id long, text string, pairs string").repartition(3)
    expected = list(walk(TEXTS))
    counts = Counter(pair for _, links in expected for pair in set(links))
    best = {}
    for (a, _), n in counts.items():
        best[a] = max(best.get(a, 0), n)
    aligned = token_alignment.written(token_alignment.align_documents(docs, *PATHS), "aligned")
    vector, pairs = token_alignment.count_pairs(aligned, len(token_alignment.tokenizer_pair(*PATHS).partner))
    got = {r.doc_id: tuple(r)[1:] for r in token_alignment.with_link_counts(aligned, vector, pairs, limit).collect()}
    assert len(got) == len(TEXTS)
    for i, (sizes, links) in enumerate(expected):
        sums = sum(counts[x] == best[x[0]] for x in links), sum(counts[x] for x in links)
        assert got[i][:4] == sizes[:4] and got[i][5:] == sums and sizes[4] in (None, got[i][4]), TEXTS[i]


def test_no_documents(spark):
    assert token_alignment.align(spark.createDataFrame([], "doc_id long, text string"), *PATHS).count() == 0
