"""Verify that the backtracking BPE codec matches tiktoken's token IDs and decodes them to the original bytes."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfmark.llm import bpe, queries
from shelfmark.llm.splitting import later_additions, build_splitter
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    create_documents_df,
    prose,
)
from tests.support import read_input_rows, explain_plan, to_records

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_reference_encoder(ranks: dict[bytes, int]):
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


@pytest.fixture(scope="module")
def ranks_path(vocabularies):
    return vocabularies / queries.BYTE_RANKS_FILE


@pytest.fixture(
    scope="module", params=["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken"]
)
def encoders(request, vocabularies):
    ranks = bpe.parse_ranks((vocabularies / request.param).read_bytes())
    return bpe.BytePairCodec(
        ranks, unassigned=later_additions()
    ), make_reference_encoder(ranks)


@settings(max_examples=300, deadline=None, database=None)
@given(
    text=st.text(st.characters(exclude_categories=["Cs"]))
    | st.text("aeinst '\n.=0é語", max_size=200)
)
def test_arbitrary_text_matches_tiktoken_and_round_trips(encoders, text):
    codec, reference_encoder = encoders
    assert codec.encode(text) == reference_encoder(text)
    assert codec.decode(codec.encode(text)) == text.encode()


def test_newer_unicode_characters_match_tiktoken(encoders):
    codec, reference_encoder = encoders
    text = "".join(
        f"é{character}'s 1{character}. "
        for character in later_additions() + "語\U0010ffff"
    )
    assert codec.encode(text) == reference_encoder(text)
    assert build_splitter(bpe.SPLIT_PATTERN, "語")("a語's é") == ["a", "語'", "s", " é"]


def test_long_pretokens_match_tiktoken(encoders):
    codec, reference_encoder = encoders
    rng = random.Random(0)
    for text in (
        "a" * 20_001,
        "=" * 9_999,
        " " * 3_000 + "x",
        "".join(rng.choices("abcdeinst", k=20_000)),
    ):
        assert codec.encode(text) == reference_encoder(text)


@pytest.mark.parametrize("seed", range(20))
def test_encoding_with_heavy_backtracking_matches_tiktoken(seed):
    rng, ranks = random.Random(seed), dict(BYTE_RANKS)
    texts = [
        "".join(rng.choices("ab" if seed % 2 else "aaabc", k=60)) for _ in range(100)
    ]
    for text in texts[:40]:
        tokens = list(ranks)
        ids = np.frombuffer(make_reference_encoder(ranks)(text), "<u4")
        index = rng.randrange(len(ids) - 1)
        ranks.setdefault(tokens[ids[index]] + tokens[ids[index + 1]], len(ranks))
    assert list(map(bpe.BytePairCodec(ranks).encode, texts)) == list(
        map(make_reference_encoder(ranks), texts)
    )


def test_encoding_is_correct_after_cache_eviction(monkeypatch):
    monkeypatch.setattr(bpe, "MAX_REMEMBERED_WORDS", 3)
    ranks = BYTE_RANKS | {b"ba": 256, b" ba": 257}
    text = prose(random.Random(1), 200)
    assert bpe.BytePairCodec(ranks).encode(text) == make_reference_encoder(ranks)(text)


def test_rejects_invalid_vocabularies_and_unknown_token_ids():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.BytePairCodec({b"a": 0})
    with pytest.raises(ValueError, match="isn't the merge"):
        bpe.BytePairCodec(BYTE_RANKS | {b"abc": 256, b"ab": 257})
    with pytest.raises(ValueError, match="no token 256"):
        bpe.BytePairCodec(BYTE_RANKS).decode(np.array([97, 256], "<u4").tobytes())


def test_edge_case_rows_round_trip(spark, ranks_path):
    reference_encoder = make_reference_encoder(bpe.parse_ranks(ranks_path.read_bytes()))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, later_additions()[:1] + "'s"),
        (None, prose(random.Random(2), 300_000)),
    ]
    docs_df = create_documents_df(spark, rows).withColumns(
        {"ids": F.lit(7), "decoded": F.lit(8), "other": F.lit(9)}
    )
    decoded_rows = to_records(bpe.decode(bpe.encode(docs_df, ranks_path), ranks_path))
    assert len(decoded_rows) == len(rows)
    for row in decoded_rows:
        assert (row["ids"], row["decoded"], row["other"]) == (
            reference_encoder(row["text"]),
            (row["text"] or "").encode(),
            9,
        )
    assert bpe.encode(docs_df.limit(0), ranks_path).collect() == []


def test_handles_null_ids_and_invalid_utf8(spark, ranks_path):
    malformed_df = spark.sql(
        "SELECT CAST(X'61FF' AS string) AS text, CAST(NULL AS binary) AS ids"
    )
    assert bpe.decode(malformed_df, ranks_path).select("decoded").first()[0] == b""
    assert (
        bpe.encode(malformed_df, ranks_path, and_decode=True)
        .select("decoded")
        .first()[0]
        == "a�".encode()
    )


def test_sample_corpus_round_trips_without_shuffle(spark, sample, ranks_path):
    reference_encoder = make_reference_encoder(bpe.parse_ranks(ranks_path.read_bytes()))
    report_df = queries.bpe_round_trip(spark, sample)
    assert "Exchange" not in explain_plan(report_df)
    assert index_by_doc_id(report_df) == {
        row["doc_id"]: {
            "doc_id": row["doc_id"],
            "n_tokens": len(ids := reference_encoder(row["text"])) // 4,
            "ids_sha256": hashlib.sha256(ids).hexdigest(),
            "decoded_sha256": hashlib.sha256(row["text"].encode()).hexdigest(),
        }
        for row in read_input_rows(sample, "documents")
    }
