"""The columns that jobs over whole tables derive from their operators, against plain versions."""

from __future__ import annotations

import hashlib
import re
import zlib

import xxhash

from loglens.llm import queries
from loglens.llm.secret_scan import scan_secrets
from loglens.llm.substring_dedup import remove_repeated_passages
from loglens.sources.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in read_table(spark, folder, "documents").select("doc_id", "text").collect()}


def test_passages_are_digested(spark, small_dir):
    kept = {r.doc_id: r.kept_text for r in remove_repeated_passages(read_table(spark, small_dir, "documents")).collect()}
    found = queries.repeated_passages(spark, small_dir).collect()
    docs = texts(spark, small_dir)
    assert len(found) == len(docs) and any(r.n_removed for r in found)
    for r in found:
        words = WORD.findall(docs[r.doc_id])
        assert (r.n_words, r.kept_sha256) == (len(words), sha256(kept[r.doc_id]))
        assert r.n_removed or r.kept_sha256 == sha256(" ".join(words))


def test_tokens_over_the_limit(spark, small_dir):
    docs, found = texts(spark, small_dir), queries.token_counts(spark, small_dir).collect()
    assert {r.over_limit for r in found} == {True, False}
    assert all(r.over_limit == (r.n_tokens > 512) and r.n_bytes == len(docs[r.doc_id].encode()) for r in found)


def test_secrets_are_listed_and_digested(spark, odd_dir):
    spans = {r.doc_id: r.spans for r in scan_secrets(read_table(spark, odd_dir, "documents")).collect()}
    found = queries.secrets(spark, odd_dir).collect()
    assert any(r.spans for r in found)
    known = ["assign", "access", "hex"]

    def listed(spans, kinds):
        chosen = sorted((s.start, kinds.index(s.kind), s) for s in spans if s.kind in kinds)
        return ",".join(f"{s.kind}:{s.start}:{s.end}" for *_, s in chosen)

    for r in found:
        assert r.base_sha256 == sha256(listed(spans[r.doc_id], known)) and r.spans == listed(spans[r.doc_id], [*known, "random"])
        assert [r[f"n_{kind}"] for kind in known] == [sum(s.kind == kind for s in spans[r.doc_id]) for kind in known]


def test_quality_is_decided_by_the_score(spark, small_dir):
    found = queries.document_quality(spark, small_dir).collect()
    assert {r.predicted for r in found} == {0, 1}
    for r in found:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and r.predicted == (r.score >= 0.3)


def test_fingerprints_are_hexadecimal(spark, small_dir):
    docs = texts(spark, small_dir)
    for r in queries.near_copies(spark, small_dir).collect():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), docs[r.doc_id]))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        assert r.fingerprint == f"{sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)):016x}"


def test_one_vector_of_each_group_is_kept(spark, small_dir):
    found = queries.near_vectors(spark, small_dir).collect()
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)
    assert sum(r.kept for r in found) == len({r.component_id for r in found})
