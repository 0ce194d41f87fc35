"""Substring dedup, token counts, packing and SimHash groups against plain versions."""

from __future__ import annotations

import random
import re
import zlib
from collections import defaultdict

import pytest
import xxhash
from tokenizers import Tokenizer

from loglens.llm.byte_bpe import load_bpe, tokenizer_spec
from loglens.llm.packing import best_fit, cut_documents, pack_documents, pack_pieces
from loglens.llm.simhash_dedup import group_near_copies
from loglens.llm.substring_dedup import remove_repeated_passages
from loglens.llm.token_counts import count_tokens, encode_spliced

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, hash int, place_id string, fingerprint int, unit int, length int"


def table(spark, rows):
    """Documents with further columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, 1, "x", 2, 3, 4) for i, t in rows], SCHEMA).repartition(3)


def made_up_documents(seed: int, count: int = 60):
    """Invented texts with shared passages, copies, periodic runs and odd white space."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(40)] + ["é", " ", "日本", "a b", "x" * 50]
    passages = [[rng.choice(words) for _ in range(rng.randint(18, 60))] for _ in range(4)]
    rows = []
    for i in range(count):
        text = [rng.choice(words) for _ in range(rng.randint(0, 50))]
        for _ in range(rng.randint(0, 2)):
            at = rng.randint(0, len(text))
            text[at:at] = rng.choice(passages)
        if i % 9 == 0:
            text += ["la", "li"] * 25
        rows.append((i * 3, rng.choice([" ", "  ", "\n", "\t\x0b"]).join(text)))
    rows += [(1000, rows[5][1]), (1001, rows[5][1]), (1002, None), (1003, ""), (1004, " \n ")]
    return rows


def expected_passages(rows, window):
    first, tokens = {}, {i: WORD.findall(t or "") for i, t in rows}
    for i in sorted(tokens):
        for s in range(len(tokens[i]) - window + 1):
            first.setdefault(tuple(tokens[i][s : s + window]), (i, s))
    out = {}
    for i, words in tokens.items():
        keep = [True] * len(words)
        for s in range(len(words) - window + 1):
            if first[tuple(words[s : s + window])] != (i, s):
                keep[s : s + window] = [False] * window
        out[i] = (len(words), keep.count(False), " ".join(w for w, k in zip(words, keep) if k))
    return out


@pytest.mark.parametrize(("window", "anchor", "cells"), [(20, 10, 1 << 20), (5, 5, 1 << 20), (7, 1, 1 << 20)])
def test_repeated_passages_match_brute_force(spark, window, anchor, cells):
    rows = made_up_documents(window)
    found = remove_repeated_passages(table(spark, rows), window=window, anchor_words=anchor, sketch_cells=cells).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found} == expected_passages(rows, window)
    assert len(found) == len(rows)


def test_repeated_passages_of_odd_rows(spark):
    text = " ".join(f"v{i}" for i in range(30))
    rows = [(None, text), (4, text), (4, text), (9, text)]
    found = remove_repeated_passages(table(spark, rows)).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.n_removed) for r in found) == [
        (False, 4, 0), (False, 4, 0), (False, 9, 30), (True, 0, 30)
    ]
    assert remove_repeated_passages(table(spark, [])).count() == 0


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(tokenizer_spec())


LONG = [
    "word " * 3000,
    "x" * 5000,
    " " * 3000 + "a" + "\n" * 2000,
    "слово и дело " * 500,
    "日本語のテキスト" * 400,
    "a <|endoftext|>b" * 300,
    "<|endoftext|>" * 300,
    "it's 1234,5 don't!!   　 " * 200,
    "🙂👍🏽 " * 500 + "é" * 900,
]


@pytest.mark.parametrize("chunk,overlap", [(64, 4), (100, 16), (1000, 200), (1 << 16, 256)])
def test_spliced_ids_equal_those_of_the_whole_text(library, chunk, overlap):
    bpe, rng = load_bpe(tokenizer_spec()), random.Random(chunk)
    mixed = ["".join(rng.choice(["ab", " ", "  ", "\n", "é", "1", "'s", "!", "<|endoftext|>", "日"]) for _ in range(1500)) for _ in range(20)]
    for text in LONG + mixed:
        assert encode_spliced(text, bpe, chunk, overlap).tolist() == library.encode(text, add_special_tokens=False).ids


def test_token_counts_of_odd_rows(spark, library):
    rows = [(1, None), (2, ""), (None, "a b"), (3, LONG[7]), (3, LONG[7])]
    found = sorted((r.doc_id or 0, r.n_bytes, r.n_tokens) for r in count_tokens(table(spark, rows)).collect())
    long = (3, len(LONG[7].encode()), len(library.encode(LONG[7]).ids))
    assert found == [(0, 3, 2), (1, 0, 0), (2, 0, 0), long, long]
    assert count_tokens(table(spark, [])).count() == 0


def check_layout(rows, capacity):
    places = defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for parts in places.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    return len(places)


def test_packed_documents_give_back_their_ids(spark, library):
    rows = [(i, " ".join(["some word"] * (i * i % 1500))) for i in range(60)] + [(70, None), (71, ""), (5, "again"), (None, "no id")]
    found = pack_documents(table(spark, rows)).collect()
    check_layout(found, 1024)
    pieces = sorted((r.doc_id or -1, r.piece, r.start, r.length, r.ids_crc32) for r in found)
    expected = []
    for doc_id, text in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        at, piece, step = 0, 0, len(ids) % 1024 or 1024
        while at < len(ids):
            part = b"".join(x.to_bytes(4, "little") for x in ids[at : at + step])
            expected.append((doc_id or -1, piece, at, len(part) // 4, zlib.crc32(part)))
            at, piece, step = at + step, piece + 1, 1024
    assert pieces == sorted(expected)
    assert pack_documents(table(spark, [])).count() == 0
    assert cut_documents(table(spark, [(1, None)])).first().length == 1


def test_rounds_of_packing_come_near_the_least_number_of_bins(spark):
    rng = random.Random(6)
    lengths = [rng.choice([rng.randint(1, 1023), rng.randint(1, 200), 1024]) for _ in range(6000)]
    pieces = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "doc_id long, length long").repartition(4)
    found = pack_pieces(pieces, items_per_task=700).collect()
    assert sorted(r.doc_id for r in found) == list(range(6000))
    assert check_layout(found, 1024) <= 1.01 * sum(lengths) / 1024 + 2
    stuck = spark.createDataFrame([(i, 600) for i in range(900)], "doc_id long, length long")
    assert check_layout(pack_pieces(stuck, items_per_task=100).collect(), 1024) == 900


def test_best_fit_takes_the_tightest_bin():
    assert best_fit([7, 5, 3, 5, 2], 10) == ([0, 1, 0, 1, 2], [0, 0, 7, 5, 0], [10, 10, 2])


def plain_simhash(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_all_pairs(spark):
    rng = random.Random(3)
    rows = []
    for i in range(40):
        words = [f"T{rng.randint(0, 3000)}" for _ in range(rng.choice([1, 2, 30, 400]))]
        rows.append((len(rows) + 7, " ".join(words)))
        for _ in range(rng.randint(0, 5)):
            words[rng.randrange(len(words))] = "Édit"
            rows.append((len(rows) + 7, "\n".join(words)))
    rows += [(2, None), (3, ""), (900, " "), (901, rows[0][1].upper()), (901, rows[0][1])]
    prints = [(i, plain_simhash(t)) for i, t in rows]
    root = list(range(len(rows)))
    for _ in rows:
        for a, (_, x) in enumerate(prints):
            for b, (_, y) in enumerate(prints):
                if (x ^ y).bit_count() <= 2:
                    root[a] = root[b] = min(root[a], root[b])
    least = {r: min(prints[k][0] for k in range(len(rows)) if root[k] == r) for r in set(root)}
    expected = sorted((i, fp, least[root[k]]) for k, (i, fp) in enumerate(prints))
    found = group_near_copies(table(spark, rows)).collect()
    assert sorted((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in found) == expected
    assert len({r.component_id for r in found}) < len(rows) - 10
    assert group_near_copies(table(spark, [])).count() == 0
