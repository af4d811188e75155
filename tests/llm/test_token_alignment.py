"""Token alignment against a byte-by-byte comparison of the two libraries' tokens."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import tokenizers

from trendline.llm import token_alignment
from trendline.llm.bpe import codec

BYTE_FILE, PIECE_FILE = (os.path.join(os.environ["TOKENIZER_DIR"], name)
                         for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdeghiorst", k=rng.randint(1, 12))) for _ in range(200)]
    prose = [" ".join(rng.choices(words, k=50)) for _ in range(40)]
    return [None, "", " ", "  two  spaces ", "\n\nline\tend\n", "<|endoftext|> <s> </s> <unk> <0x41>", "漢字 🎉 é é",
            "a▁b", "x\x00y", "naïve café", "a" * 5000, "word " * 300_000, prose[0], *prose]


def tokens(text):
    """Ids and end offsets of both tokenizers."""
    by_bytes = tokenizers.Tokenizer.from_file(BYTE_FILE)
    by_bytes.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=PIECE_FILE)
    whole = b" " + text.encode()
    both = []
    for ids, of in ((by_bytes.encode(" " + text, add_special_tokens=False).ids, codec(BYTE_FILE).bytes_of.get),
                    (pieces.encode(text), lambda i: bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i)
                     else pieces.id_to_piece(i).replace("▁", " ").encode())):
        if b"".join(map(of, ids)) != whole:
            return None
        both.append((ids, np.cumsum([len(of(i)) for i in ids]).tolist()))
    return both


def brute_force(text):
    found = tokens(text) if text else None
    if not found:
        return 0, 0, 0, "", Counter()
    (a, ends_a), (b, ends_b) = found
    groups, links, i, j = [], Counter(), 0, 0
    for end in sorted(set(ends_a) & set(ends_b)):
        k, m = ends_a.index(end, i) + 1, ends_b.index(end, j) + 1
        groups.append(f"{','.join(map(str, a[i:k]))}|{','.join(map(str, b[j:m]))}")
        for x in range(i, k):
            for y in range(j, m):
                if max(ends_a[x - 1] if x else 0, ends_b[y - 1] if y else 0) < min(ends_a[x], ends_b[y]):
                    links[a[x], b[y]] += 1
        i, j = k, m
    return len(a), len(b), len(groups), ";".join(groups), links


@pytest.mark.parametrize("part_links", [10 ** 6, 50])
def test_alignment_and_link_counts(spark, texts, monkeypatch, part_links):
    monkeypatch.setattr(token_alignment, "PART_LINKS", part_links)
    docs = spark.createDataFrame([(i, t, "x", 7) for i, t in enumerate(texts)],
                                 "doc_id long, text string, groups string, pair long").repartition(3)
    aligned = token_alignment.align_tokens(docs, BYTE_FILE, PIECE_FILE)
    got = {r.doc_id: r for r in token_alignment.rate_links(aligned).collect()}
    want = {i: brute_force(t) for i, t in enumerate(texts)}
    held, best = Counter(pair for w in want.values() for pair in w[4]), defaultdict(int)
    for (a, _), n in held.items():
        best[a] = max(best[a], n)
    assert len(got) == len(texts)
    for i, (*figures, links) in want.items():
        r = got[i]
        assert [r.n_a, r.n_b, r.n_groups] == figures[:3]
        assert hashlib.sha256(r.groups.encode()).digest() == hashlib.sha256(figures[3].encode()).digest()
        assert r.n_links == sum(links.values())
        assert r.n_best == sum(n for pair, n in links.items() if held[pair] == best[pair[0]])
        assert r.count_sum == sum(n * held[pair] for pair, n in links.items())


def test_forgotten_windows_change_nothing(monkeypatch, texts):
    monkeypatch.setattr(token_alignment, "REMEMBERED", 5)
    small = token_alignment.TokenAligner(BYTE_FILE, PIECE_FILE)
    for text in texts[12:20]:
        assert small.align(text)[:4] == brute_force(text)[:4]
        assert len(small) <= 5


def test_remembered_windows_are_bounded_in_all(monkeypatch, texts):
    monkeypatch.setattr(token_alignment, "REMEMBERED", 6)
    small = token_alignment.TokenAligner(BYTE_FILE, PIECE_FILE)
    for text in texts[12:20]:
        small.align(text)
        assert len(small) + len(small.earlier) <= 6


def test_long_texts_are_not_remembered():
    both = token_alignment.TokenAligner(BYTE_FILE, PIECE_FILE)
    for text in ("ab" * 10_000, "a long text " * 2_000):
        assert both.align(text)[0] > 1_000 and not both and not both.earlier


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.rate_links(token_alignment.align_tokens(docs, BYTE_FILE, PIECE_FILE)).collect() == []
