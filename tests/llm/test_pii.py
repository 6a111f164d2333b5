"""Tests that PII pseudonymisation is format-preserving, consistent, complete and reversible."""

import re
from datetime import date, datetime
from ipaddress import ip_address

import pytest

from pulseloom.llm import queries
from pulseloom.llm.feistel import FeistelCipher
from pulseloom.llm.pii import pseudonymise, reidentify
from pulseloom.llm.pii_formats import iban_residue, luhn_residue
from tests.llm.support import documents, records, values

# The key and all PII in this module are synthetic test data.
KEY = b"a key for the test"
EXPECTED_PII_KINDS = {
    "4111 1111 1111 1111": "card",
    "4111111111111111": "card",
    "4111111111111112": "long_number",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "078-05-1120": "ssn",
    "203.0.113.77": "ipv4",
    "+1 (202) 555-0143": "phone",
    "202-555-0143": "phone",
    "+44 20 7946 0958": "phone",
    "Zoé.Doe42@mail.example.org": "email",
    "1984-02-29": "date",
    "29.02.1984": "date",
    "02/29/1984": "date",
    "February 29, 1984": "date",
    "29/02/1984": "date",
}


@pytest.fixture(scope="module")
def pseudonym_of(spark):
    rows = records(
        pseudonymise(
            documents(spark, [f"😀 {value}." for value in EXPECTED_PII_KINDS]), KEY
        )
    )
    for row, kind in zip(rows, EXPECTED_PII_KINDS.values()):
        assert row["pii"] == [{"kind": kind, "start": 2, "end": len(row["text"]) - 1}]
    return {value: row["text"][2:-1] for value, row in zip(EXPECTED_PII_KINDS, rows)}


@pytest.mark.parametrize("size", [2, 10, 97, 1_000])
def test_feistel_cipher_is_invertible_permutation_without_fixed_points(size):
    cipher = FeistelCipher(KEY, "test", size)
    encrypted = [cipher.neighbour(number, 1) for number in range(size)]
    assert (
        sorted(encrypted)
        == list(range(size))
        == [cipher.neighbour(value, -1) for value in encrypted]
    )
    assert all(before != after for before, after in enumerate(encrypted))


def test_pseudonyms_change_value_and_preserve_format(pseudonym_of):
    def to_format_mask(value):
        return re.sub(r"\d", "9", re.sub(r"[^\W\d]", "a", value))

    for value, pseudonym in pseudonym_of.items():
        assert pseudonym != value
        assert to_format_mask(pseudonym) == to_format_mask(value) or value.startswith(
            "February"
        )


def test_pseudonyms_preserve_checksum_and_address_validity(pseudonym_of):
    assert luhn_residue(pseudonym_of["4111111111111111"]) == 0
    assert luhn_residue(pseudonym_of["4111111111111112"]) != 0
    assert iban_residue(pseudonym_of["GB82 WEST 1234 5698 7654 32"]) == 1
    assert ip_address(pseudonym_of["203.0.113.77"])


def test_pseudonyms_are_consistent_across_formats(pseudonym_of):
    assert (
        pseudonym_of["4111 1111 1111 1111"].replace(" ", "")
        == pseudonym_of["4111111111111111"]
    )
    assert pseudonym_of["+1 (202) 555-0143"][-8:] == pseudonym_of["202-555-0143"][-8:]
    expected_date = date.fromisoformat(pseudonym_of["1984-02-29"])
    date_formats = {
        "29.02.1984": "%d.%m.%Y",
        "02/29/1984": "%m/%d/%Y",
        "February 29, 1984": "%B %d, %Y",
    }
    assert {
        datetime.strptime(pseudonym_of[value], fmt).date()
        for value, fmt in date_formats.items()
    } == {expected_date}


def test_reidentification_requires_same_key(spark):
    text = "; and\n".join(EXPECTED_PII_KINDS) + ", " + ", ".join(EXPECTED_PII_KINDS)
    pseudonymised_df = pseudonymise(documents(spark, [text]), KEY)
    assert values(reidentify(pseudonymised_df, KEY), "text") == [text]
    (wrong_key_text,) = values(reidentify(pseudonymised_df, b"another key"), "text")
    assert not any(value in wrong_key_text for value in EXPECTED_PII_KINDS)


def test_detects_iban_followed_by_word_or_number(spark):
    suffix_by_iban = {
        "BE68 5390 0754 7034": " BIC ABCDBEBB",
        "AT611904300234573201": " 250 EUR",
    }
    texts = [iban + suffix for iban, suffix in suffix_by_iban.items()]
    rows = records(pseudonymise(documents(spark, texts), KEY))
    for row, (iban, suffix) in zip(rows, suffix_by_iban.items(), strict=True):
        assert row["pii"] == [{"kind": "iban", "start": 0, "end": len(iban)}]
        assert (
            iban not in row["text"]
            and iban_residue(row["text"].removesuffix(suffix)) == 1
        )


def test_invalid_pii_candidates_are_unchanged(spark):
    text = "2023-02-30, 1.2.3.4.5, 300.1.1.1, 000-12-3456, pi 3.14159265358979323, a@b, 12 apples"
    text += ", commit ab1234567890123456cd"
    assert values(pseudonymise(documents(spark, [text]), KEY), "text") == [text]


def test_replaces_all_corpus_pii_and_preserves_other_text(spark, corpus_dir, corpus):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\b(?:\d+\.){3}\d+"
    )
    with pytest.warns(UserWarning, match="anyone can undo"):
        rows = records(queries.pii_pseudonyms(spark, corpus_dir))
    assert len(rows) == len(corpus) and any(row["pii"] for row in rows)
    for row in rows:
        text = corpus[row["doc_id"]]["text"]
        assert not any(value in row["text"] for value in pii_pattern.findall(text))
        assert pii_pattern.split(text) == pii_pattern.split(row["text"])
