"""Tests that pseudonyms are format-preserving, consistent and reversible. All identifiers and keys are synthetic."""

from __future__ import annotations

import datetime
import ipaddress
import random
import re

import pytest
from pyspark.sql import functions as F

from shelfmark.llm import queries
from shelfmark.llm.feistel import bounded_field, permute
from shelfmark.llm.pseudonyms import pseudonymise, restore
from shelfmark.session import changed_settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    create_documents_df,
    prose,
)
from tests.support import to_row_multiset, read_input_rows, explain_plan, to_records

KEY = "a key for the tests"


def passes_luhn(number: str) -> bool:
    digits = [int(digit) for digit in re.findall(r"\d", number)][::-1]
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(digits)
        )
        % 10
        == 0
    )


def passes_mod_97(iban: str) -> bool:
    return (
        int(
            "".join(
                str(int(char, 36)) for char in (iban[4:] + iban[:4]).replace(" ", "")
            )
        )
        % 97
        == 1
    )


def shape(value: str) -> str:
    return re.sub(r"\d", "0", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", value)))


VALID_PII_CASES = {
    "email": (
        ["Mia.Roe+x@mail1.example.com", "josé_7@example.org"],
        lambda value: value.endswith((".com", ".org")),
    ),
    "iban": (["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"], passes_mod_97),
    "card": (
        [
            "4111111111111111",
            "4111 1111 1111 1111",
            "5500-0000-0000-0004",
            "3782 822463 10005",
            "9792000000000003",
        ],
        passes_luhn,
    ),
    "phone": (
        [
            "+1 (212) 555-0187",
            "212.555.0187",
            "(212) 555-0187",
            "+12125550187",
            "+44 20 7946 0958",
        ],
        re.compile(r"\+44|(\+1 ?)?\(?[2-9]\d\d\D*[2-9]").match,
    ),
    "ssn": (
        ["078-05-1120", "667-01-0001", "899-99-9999"],
        lambda value: not re.search("^(000|666|9)|-00-|-0000", value),
    ),
    "ipv4": (["192.0.2.17", "0.10.100.255"], ipaddress.IPv4Address),
}
DATE_FORMATS = ["%Y-%m-%d", "%Y/%m/%d", "%d.%m.%Y", "%m/%d/%Y", "%d %B %Y", "%B %d, %Y"]
INVALID_PII_VALUES = [
    *[
        "4111111111111112",
        "DE88370400440532013000",
        "666-12-3456",
        "123-00-4567",
        "123-456-7890",
        "9780000000008",
    ],
    *[
        "256.1.1.1",
        "1.2.3.4.5",
        "01.2.3.4",
        "2023-02-29",
        "1899-12-31",
        "13/13/2020",
        "31 April 2020",
    ],
    *[
        "x4111111111111111",
        "41111111111111110000000",
        "version 2.0, page 17",
        "@home a@b",
        "1" * 5_000,
    ],
]


@pytest.fixture(scope="module")
def rewritten(spark) -> dict[str, dict]:
    """Embed each example value in a sentence and return the pseudonymised rows, keyed by original value."""
    dates = [
        datetime.date(1984, 2, 29).strftime(date_format) for date_format in DATE_FORMATS
    ]
    values = [
        *(value for examples, _ in VALID_PII_CASES.values() for value in examples),
        *dates,
        *INVALID_PII_VALUES,
    ]
    output_by_id = index_by_doc_id(
        pseudonymise(
            create_documents_df(
                spark, enumerate(f"See é {value}." for value in values)
            ),
            KEY,
        )
    )
    return {value: output_by_id[doc_id] for doc_id, value in enumerate(values)}


@pytest.mark.parametrize("kind", VALID_PII_CASES)
def test_pseudonym_is_different_valid_value_with_same_format(rewritten, kind):
    examples, is_valid = VALID_PII_CASES[kind]
    for value in examples:
        [pseudonym] = rewritten[value]["pseudonyms"]
        replacement = pseudonym["value"]
        assert (
            pseudonym["kind"] == kind
            and rewritten[value]["text"] == f"See é {replacement}."
        )
        assert (
            replacement != value
            and shape(replacement) == shape(value)
            and is_valid(replacement)
        )


def test_pseudonyms_are_consistent_across_formats(rewritten):
    def get_pseudonym(value: str) -> str:
        return rewritten[value]["pseudonyms"][0]["value"]

    assert get_pseudonym("4111 1111 1111 1111").replace(" ", "") == get_pseudonym(
        "4111111111111111"
    )
    assert (
        len(
            {
                re.sub(r"\D", "", get_pseudonym(phone))[-10:]
                for phone in VALID_PII_CASES["phone"][0][:4]
            }
        )
        == 1
    )
    original_date = datetime.datetime(1984, 2, 29)
    [pseudonymised_date] = {
        datetime.datetime.strptime(
            get_pseudonym(original_date.strftime(date_format)), date_format
        )
        for date_format in DATE_FORMATS
    }
    assert (
        pseudonymised_date != original_date and 1900 <= pseudonymised_date.year <= 2099
    )


def test_invalid_pii_values_are_unchanged(rewritten):
    for value in INVALID_PII_VALUES:
        assert (rewritten[value]["text"], rewritten[value]["pseudonyms"]) == (
            f"See é {value}.",
            [],
        )


def test_feistel_network_is_invertible_permutation_dependent_on_key_and_tweak(spark):
    id_col = F.col("id")
    fields = F.array(
        bounded_field(id_col % 3 + 1, 1, 3),
        bounded_field(id_col % 7, 0, 6),
        bounded_field(id_col % 10 + 20, 20, 29),
    )
    encrypted_cols = [
        permute(fields, key, F.lit(tweak))
        for key, tweak in ((KEY, "a"), (KEY, "b"), ("other", "a"))
    ]
    rows = (
        spark.range(210)
        .select(
            fields,
            permute(encrypted_cols[0], KEY, F.lit("a"), inverse=True),
            *encrypted_cols,
        )
        .collect()
    )
    plaintext, decrypted, *ciphertexts = zip(*rows)
    assert decrypted == plaintext
    assert all(sorted(values) == sorted(plaintext) for values in ciphertexts)
    assert all(
        sum(a == b for a, b in zip(ciphertexts[0], other)) < 8
        for other in (plaintext, *ciphertexts[1:])
    )


def test_round_trip_restores_edge_case_long_and_pii_dense_texts(spark):
    rng = random.Random(0)
    values = [
        value for examples, _ in VALID_PII_CASES.values() for value in examples
    ] + ["1900-01-01", "2099-12-31T23:59:00Z"]
    pii_dense_text = "192.0.2.1 4111111111111111 +1 (212) 555-0187 5500000000000004 a@example.com 198.51.100.7"
    long_text = " ".join(prose(rng, 10_000) + f" <{value}>" for value in values)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, pii_dense_text),
        (50, pii_dense_text),
        (None, long_text),
        (51, "a." * 50_000 + "@"),
    ]
    pseudonymised_rows = to_records(
        pseudonymise(
            create_documents_df(spark, rows).withColumn("pseudonyms", F.lit("mine")),
            KEY,
        )
    )
    expected_counts = {50: 6, None: len(values)}
    assert all(
        len(row["pseudonyms"]) == expected_counts.get(row["doc_id"], 0)
        for row in pseudonymised_rows
    )
    assert not any(
        value in (row["text"] or "") for value in values for row in pseudonymised_rows
    )
    assert to_row_multiset(
        restore(
            create_documents_df(
                spark, [(row["doc_id"], row["text"]) for row in pseudonymised_rows]
            ),
            KEY,
        )
    ) == to_row_multiset(rows)


def test_handles_empty_input_and_rejects_empty_key(spark):
    assert pseudonymise(create_documents_df(spark, []), KEY).collect() == []
    with pytest.raises(ValueError, match="key"):
        pseudonymise(create_documents_df(spark, []), "")


def test_reads_key_from_session_config_and_warns_on_fallback(spark, caplog):
    with changed_settings(spark, {queries.SECRET_CONFIG_KEY: KEY}):
        assert queries.get_pseudonym_key(spark) == KEY and not caplog.text
    assert (
        queries.get_pseudonym_key(spark) == queries.DRY_RUN_KEY
        and "public key" in caplog.text
    )


def test_sample_corpus_is_pseudonymised_without_python_udfs_or_shuffle(spark, sample):
    report_df = queries.pseudonymised_texts(spark, sample)
    assert not re.search("Python|Arrow|Pandas|Exchange", explain_plan(report_df))
    output_by_id = index_by_doc_id(report_df)
    pii_count = 0
    for row in read_input_rows(sample, "documents"):
        matches = re.findall(
            r"[\w.]+@[\w.]+\w|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\b(?:\d+\.){3}\d+",
            row["text"],
        )
        pii_values = [
            value for value in matches if not value.isdigit() or passes_luhn(value)
        ]
        output_row = output_by_id[row["doc_id"]]
        assert not any(value in output_row["text"] for value in pii_values)
        assert shape(output_row["text"]) == shape(row["text"]) and (
            output_row["text"] == row["text"]
        ) == (output_row["n_replaced"] == 0)
        pii_count += len(pii_values)
    assert pii_count > 50
