"""Token alignment against token-by-token comparison."""

import os
import random
from collections import Counter
from functools import reduce
from hashlib import sha256
from operator import add

import pytest
import sentencepiece
from tokenizers import Tokenizer

from candela.llm import tokenizer_alignment as T

FOLDER = os.environ["TOKENIZER_DIR"]


def _plain(text, a_tok, b_tok):
    """Groups and overlaps found by comparing byte ranges, or nothing if a text isn't spelt exactly."""
    whole = " " + text
    ids = a_tok.encode(whole, add_special_tokens=False)
    a, at = [], 0
    byte_of = {c: b for b, c in enumerate(_byte_characters())}
    for i, t in zip(ids.ids, ids.tokens):
        a.append((i, at, at := at + len(t)))
    b, bt = [], 0
    for i in b_tok.encode(text):
        piece = b_tok.id_to_piece(i)
        b.append((i, bt, bt := bt + (1 if b_tok.is_byte(i) else len(piece.replace("▁", " ").encode()))))
    spelt = bytes(byte_of[c] for t in ids.tokens for c in t)
    if not text or spelt != whole.encode() or b_tok.decode([i for i, *_ in b]) != text:
        return [], []
    common = sorted({e for *_, e in a} & {e for *_, e in b})
    groups = [[",".join(str(i) for i, s, e in x if lo <= s and e <= hi) for x in (a, b)] for lo, hi in zip([0, *common], common)]
    links = [(i, j) for i, s, e in a for j, u, v in b if s < v and u < e]
    return ["|".join(g) for g in groups], links


def _byte_characters():
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


@pytest.fixture(scope="module")
def plain():
    a_tok = Tokenizer.from_file(f"{FOLDER}/{T.BYTE_LEVEL}")
    a_tok.encode_special_tokens = True
    b_tok = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/{T.PIECES}")
    return lambda text: _plain(text, a_tok, b_tok)


TEXTS = [
    "The unbelievable  story\n\n of ångström and 12345 naïve cafés.", " two leading", "x", " ", "\n", "tabs\t and end ", None, "",
    "a▁b", "<|endoftext|> and <s> </s>", "日本語のテキスト", "👩‍👩‍👧 emoji", "\x00 zero", "The unbelievable  story\n\n of ångström and 12345 naïve cafés.",
]


def test_report_equals_comparison_of_byte_ranges(spark, plain):
    rows = [(i % 9, t, "clash") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, links string")
    found = [plain(t or "") for t in TEXTS]
    counts = Counter(p for _, links in found for p in set(links))
    most = {a: max(n for (x, _), n in counts.items() if x == a) for a, _ in counts}
    expected = []
    for (i, _, _), (groups, links) in zip(rows, found):
        n_a, n_b = (sum(g.split("|")[k].count(",") + 1 for g in groups) for k in (0, 1))
        digest = sha256(";".join(groups).encode()).hexdigest() if groups else ""
        best = sum(counts[p] == most[p[0]] for p in links)
        expected.append((i, n_a, n_b, len(groups), len(links), best, sum(counts[p] for p in links), digest))
    assert sorted(map(tuple, T.alignment_report(docs).collect())) == sorted(expected)
    assert T.alignment_report(docs.limit(0)).count() == 0


def _random_text(rng, n):
    return "".join(rng.choice(["the ", "ing", " un", "é", "  ", "\n", "日本", "x" * 9, ", ", "12", "token"]) for _ in range(n))


def test_fragments_join_in_any_order(plain):
    with open(f"{FOLDER}/{T.BYTE_LEVEL}", "rb") as a, open(f"{FOLDER}/{T.PIECES}", "rb") as b:
        pair = T.TokenizerPair(a.read(), b.read())
    rng = random.Random(3)
    for _ in range(200):
        text = _random_text(rng, rng.randrange(1, 40))
        tokens = pair.tokens(" " + text)
        cuts = sorted(rng.randrange(len(text.encode()) + 2) for _ in range(4))
        ends = [*cuts, len(text.encode()) + 1]
        parts = [T.Fragment(T.NONE) + T.Fragment(tokens.cut(e)[0].cut(s)[1]) for s, e in zip([-1, *cuts], ends)]
        left = reduce(add, parts)
        right = parts[0] + (parts[1] + (parts[2] + parts[3])) + parts[4]
        for joined in (left, right):
            closed = (T.BEGINNING + T.Fragment.unpacked(joined.packed())).closed
            groups, links = plain(text)
            assert closed.groups == ";".join(groups) and closed.times.sum() == len(links)


def test_long_texts_are_encoded_in_ranges(spark):
    rng = random.Random(4)
    texts = [_random_text(rng, 20_000), "日本" * 5000, _random_text(rng, 3000) + "▁", _random_text(rng, 10)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ranges = sorted(T.align_texts(docs, range_bytes=1500).collect())
    assert ranges == sorted(T.align_texts(docs).collect())
    assert len(list(T.byte_ranges(" " + texts[0], 1500))) > 16 and ranges[2].n_a == 0
