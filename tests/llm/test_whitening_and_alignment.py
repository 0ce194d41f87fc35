"""Whitened vectors and aligned tokens against plain versions."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from loglens.llm.token_alignment import PieceBpe, align_tokens, piece_model
from loglens.llm.token_counts import encode_spliced
from loglens.llm.byte_bpe import load_bpe, tokenizer_spec
from loglens.llm.whitening import bit_planes, whiten_vectors

VECTORS = "vec_id long, embedding array<double>, steps string, n int, place int, component string"


def vectors(spark, rows):
    """Vectors with further columns whose names the operator uses inside."""
    return spark.createDataFrame([(i, v, "x", 1, 2, "y") for i, v in rows], VECTORS).repartition(3)


def made_up_vectors(count=150, width=20):
    rng = np.random.default_rng(5)
    made = rng.normal(3, 1, (count, width)) @ rng.normal(0, 1, (width, width))
    rows = [(i, v.tolist()) for i, v in enumerate(made)]
    return rows + [(900, rows[0][1]), (901, rows[0][1]), (900, rows[0][1]), (None, rows[1][1])]


def test_whitened_vectors_match_a_plain_decomposition(spark):
    rows = made_up_vectors()
    odd = [(1, None), (2, []), (3, [None] * 20), (4, [float("nan")] * 20), (5, [float("-inf")] + [0.0] * 19)]
    found = whiten_vectors(vectors(spark, rows + odd)).collect()
    assert len(found) == 16 * len(rows)
    x = {tuple(int(np.floor(64 * c)) + 1_000_000 for c in v) for _, v in rows}
    n, total = len(x), [sum(column) for column in zip(*x)]
    centred = np.array([[c - s / n for c, s in zip(v, total)] for v in x])
    spread = np.linalg.eigvalsh(centred.T @ centred / n)[::-1]
    steps = {i: [int(np.floor(64 * c)) + 1_000_000 for c in v] for i, v in rows}
    whitened = defaultdict(dict)
    for r in found:
        assert r.n == n and r.identity_error < 1e-9
        assert r.deviation == sum((n * c - s) ** 2 for c, s in zip(steps[r.vec_id], total))
        assert r.explained == pytest.approx(spread[r.component - 1] / spread.sum())
        whitened[tuple(steps[r.vec_id])][r.component] = r.whitened
    made = np.array([[w[c] for c in range(1, 17)] for w in whitened.values()])
    assert len(made) == n
    assert np.abs(made.T @ made / n - np.eye(16)).max() < 1e-9
    # each column is the plain projection on one axis, up to its sign
    at = np.array(list(whitened)) - np.array(total) / n
    axes = np.linalg.eigh(centred.T @ centred / n)[1][:, ::-1][:, :16]
    plain = at @ axes / np.sqrt(spread[:16])
    assert np.abs(np.abs(plain) - np.abs(made)).max() < 1e-6


def test_whitening_of_tables_without_variance(spark):
    assert whiten_vectors(vectors(spark, [])).count() == 0
    assert whiten_vectors(vectors(spark, [(1, None)])).count() == 0
    assert whiten_vectors(vectors(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).count() == 0
    line = whiten_vectors(vectors(spark, [(1, [0.0, 5.0]), (2, [1.0, 5.0])])).collect()
    assert sorted((r.vec_id, r.component, r.deviation, abs(round(r.whitened, 9)), r.explained) for r in line) == [
        (1, 1, 64**2, 1.0, 1.0), (2, 1, 64**2, 1.0, 1.0)
    ]


def test_whitening_of_very_large_components(spark):
    rows = [(i, [float(i), 1e12 * (i % 3), 0.5 * (i % 7)]) for i in range(40)]
    found = whiten_vectors(vectors(spark, rows)).collect()
    assert {r.deviation for r in found} == {None}
    assert len(found) == 40 * max(r.component for r in found)


def test_planes_hold_every_bit():
    values = np.random.default_rng(1).integers(0, 32, (130, 3))
    planes = bit_planes(values, 5)
    ones = np.bitwise_count(planes).sum(axis=2)
    assert planes.shape == (5, 3, 3)
    assert (sum(ones[b].astype(int) << b for b in range(5)) == values.sum(axis=0)).all()


DOCS = "doc_id long, text string, a int, b string, docs int, links int"
TEXTS = [
    "the quick brown fox jumps over it's lazy, dogs' 12345 tails",
    "слово и дело 日本語 🙂 é",
    "aaaaaaa  bbbb\n\n\tx   y ",
    "<|endoftext|><s> </s><unk> <0x41>",
    "the the the fox",
    "unwhitespaceable antidisestablishmentarianism thingstherebleer",
    "a▁b does not come back unchanged",
    " leading blank",
    "\n",
    "",
    None,
]


@pytest.fixture(scope="module")
def encoders():
    plain = Tokenizer.from_str(tokenizer_spec())
    plain.encode_special_tokens = True
    return plain, sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def spans(tokens):
    """``(id, start, end)`` of each ``(id, bytes)``."""
    at, out = 0, []
    for i, content in tokens:
        out.append((i, at, at + len(content)))
        at += len(content)
    return out


def plain_alignment(text, encoders):
    """Tokens, groups and links of one text, by comparing all tokens with all others."""
    plain, pieces = encoders
    whole = " " + text if text else ""
    stands = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in stands} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in stands)}
    a = [(i, bytes(letters[c] for c in plain.id_to_token(i))) for i in plain.encode(whole, add_special_tokens=False).ids]
    b = []
    for i in pieces.encode(text or "") if text else []:
        piece = pieces.id_to_piece(i)
        b.append((i, bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()))
    if any(b"".join(t for _, t in side) != whole.encode() for side in (a, b)):
        a = b = []
    a, b = spans(a), spans(b)
    links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
    groups, start = [], 0
    for end in sorted({e for *_, e in a} & {f for *_, f in b}):
        inside = [",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in (a, b)]
        groups.append("|".join(inside))
        start = end
    return len(a), len(b), groups, links


def test_aligned_tokens_match_brute_force(spark, encoders):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(4, TEXTS[4]), (None, TEXTS[4])]
    table = spark.createDataFrame([(i, t, 1, "x", 2, 3) for i, t in rows], DOCS).repartition(3)
    plain = [(i, *plain_alignment(t, encoders)) for i, t in rows]
    docs = Counter(link for *_, links in plain for link in set(links))
    most = Counter()
    for (a, _), n in docs.items():
        most[a] = max(most[a], n)
    expected = [
        (
            -1 if i is None else i, n_a, n_b, len(groups), len(links),
            sum(docs[link] == most[link[0]] for link in links), sum(docs[link] for link in links),
            hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "",
        )
        for i, n_a, n_b, groups, links in plain
    ]
    assert any(0 < groups < min(n_a, n_b) for _, n_a, n_b, groups, *_ in expected)
    for block in (1 << 21, 80):
        found = [(-1 if r.doc_id is None else r.doc_id, *r[1:]) for r in align_tokens(table, block_links=block).collect()]
        assert sorted(found) == sorted(expected)
    assert align_tokens(table.where("false")).count() == 0


def test_pieces_of_chunks_equal_those_of_the_whole_text(encoders):
    bpe = PieceBpe(piece_model())
    for text in [*filter(None, TEXTS), "one  two three " * 300, " " * 900 + "x y z"]:
        for chunk in (1, 7, 100):
            assert bpe.encode(text, chunk).tolist() == encoders[1].encode(text)


def test_long_white_space_is_encoded_like_the_library_does():
    library, bpe = Tokenizer.from_str(tokenizer_spec()), load_bpe(tokenizer_spec())
    for space in (" ", "\t", "\n", " \n", " "):
        for text in (f"a{space * 1_500_000}b", space * 5000, f"{space * 5000}<|endoftext|>{space * 4096}.", f"\x1f{space * 4097}é"):
            assert encode_spliced(text, bpe).tolist() == library.encode(text, add_special_tokens=False).ids
