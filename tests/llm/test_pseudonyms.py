from __future__ import annotations

import ipaddress
import re
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from obsforge.llm import queries
from obsforge.llm.feistel import Feistel
from obsforge.llm.inputs import pseudonym_secret
from obsforge.llm.pseudonyms import pseudonymise, replace_pii
from tests.llm import corpora

# The secret and all PII and credentials below are fake test data.
SECRET = b"made up"
CIPHER = Feistel(SECRET)
INVERSE = Feistel(SECRET, backwards=True)
PII_SAMPLES = {
    "Jo.Doe-7@example.com": "email",
    "ñez.34@mail7.example.org": "email",
    'token = "0123456789abcdef0123456789abcdef01234567"': "secret",
    "password: madeUp_Passw0rd_for_tests": "secret",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "4111 1111 1111 1111": "card",
    "4111111111111111": "card",
    "3782-822463-10005": "card",
    "078-05-1120": "ssn",
    "+1 (202) 555-0143": "phone",
    "202-555-0143": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.17": "ip",
    "2001:db8::8a2e:370:7334": "ip",
    "1984-02-29": "date",
    "29.02.1984": "date",
    "02/29/1984": "date",
    "29/02/1984": "date",
}


def pseudonymize_value(value: str) -> str:
    return replace_pii(value, CIPHER)[0]


@pytest.mark.parametrize("size", [2, 3, 10, 97, 1000])
def test_cipher_permutes_range_without_fixed_points(size):
    ciphertexts = [CIPHER.permute(value, size, "test") for value in range(size)]
    assert sorted(ciphertexts) == list(range(size))
    assert all(ciphertext != value for value, ciphertext in enumerate(ciphertexts))
    assert [
        INVERSE.permute(ciphertext, size, "test") for ciphertext in ciphertexts
    ] == list(range(size))


@pytest.mark.parametrize(("value", "kind"), PII_SAMPLES.items())
def test_replacement_preserves_format_and_is_reversible(value, kind):
    text = f"Ça va.\nSee {value}, then stop."
    replaced, findings = replace_pii(text, CIPHER)
    assert [finding[0] for finding in findings] == [kind]
    assert value not in replaced and re.sub(r"\w", "x", replaced) == re.sub(
        r"\w", "x", text
    )
    assert replace_pii(replaced, INVERSE) == (text, findings)
    assert replace_pii(text, Feistel(b"also made up"))[0] != replaced


def test_pseudonyms_are_valid_for_their_pii_type():
    digits = [int(digit) for digit in pseudonymize_value("4111111111111111")]
    assert (
        sum(digits[1::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[::2])
    ) % 10 == 0
    iban = pseudonymize_value("GB82WEST12345698765432")
    assert (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )
    assert ipaddress.ip_address(pseudonymize_value("192.0.2.17")).version == 4
    assert 1980 <= date.fromisoformat(pseudonymize_value("1984-02-29")).year < 1990


def test_pseudonyms_are_consistent_across_formats():
    assert pseudonymize_value("4111-1111-1111-1111").replace(
        "-", ""
    ) == pseudonymize_value("4111111111111111")
    assert (
        pseudonymize_value("+1 (202) 555-0143")[-8:]
        == pseudonymize_value("202-555-0143")[-8:]
    )
    assert pseudonymize_value("JO.DOE@EXAMPLE.COM").lower() == pseudonymize_value(
        "jo.doe@example.com"
    )
    assert pseudonymize_value("29.02.1984").split(".")[::-1] == pseudonymize_value(
        "1984-02-29"
    ).split("-")


@pytest.mark.parametrize(
    "text",
    [
        "4111111111111112",
        "DE88 3704 0044 0532 0130 00",
        "000-12-3456",
        "192.0.2.256 or 1.2.3.4.5",
        "1983-02-29 at 12:30:45",
        "Version 4.0, 3.1415926535897932, page 12 @ home",
        "token = the_name_of_a_variable",
    ],
)
def test_invalid_and_non_pii_values_are_unchanged(text):
    assert replace_pii(text, CIPHER) == (text, [])


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([*PII_SAMPLES, "word", "語"])),
    st.sampled_from([", ", "\n", " and "]),
)
def test_replaces_and_restores_multiple_values_in_one_text(parts, separator):
    replaced, findings = replace_pii(text := separator.join(parts), CIPHER)
    assert [finding[0] for finding in findings] == [
        PII_SAMPLES[p] for p in parts if p in PII_SAMPLES
    ]
    assert replace_pii(replaced, INVERSE)[0] == text


@settings(deadline=None)
@given(st.text("0123456789 .-+()/:@aFé_٣²\n", max_size=60))
def test_replacement_preserves_byte_length(text):
    assert len(pseudonymize_value(text).encode()) == len(text.encode())


def test_pseudonymise_preserves_rows_and_columns(spark):
    long_text = "a.b" * 100_000 + " " + "7" * 100_000 + " 192.0.2.17"
    rows = [(1, "at 192.0.2.17")] * 2 + [
        (None, "4111111111111111"),
        (2, None),
        (3, ""),
        (4, long_text),
    ]
    documents_df = corpora.with_conflicting_columns(
        corpora.make_documents_df(spark, rows)
    )
    result_df = pseudonymise(documents_df, SECRET)
    assert result_df.columns == documents_df.columns
    expected = [(doc_id, text and pseudonymize_value(text)) for doc_id, text in rows]
    assert sorted((row[:2] for row in result_df.collect()), key=repr) == sorted(
        expected, key=repr
    )
    assert expected[-1][1][-10:] == expected[0][1][-10:] != "192.0.2.17"
    assert pseudonymise(documents_df.limit(0), SECRET).collect() == []


def test_query_replaces_pii_and_is_reversible(spark, tables, stored_texts):
    result_df = queries.pii_pseudonyms(spark, tables)
    rows_by_id = corpora.collect_by_id(result_df)
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+|\+1 \(\d{3}\) \d{3}-\d{4}|\b(?:\d{1,3}\.){3}\d{1,3}\b"
    )
    assert any(pii_pattern.search(text) for text in stored_texts.values())
    for doc_id, text in stored_texts.items():
        assert not any(
            value in rows_by_id[doc_id].text for value in pii_pattern.findall(text)
        )
        assert (rows_by_id[doc_id].text == text) == (rows_by_id[doc_id].n_replaced == 0)
    restored_df = pseudonymise(result_df, pseudonym_secret(spark), restore=True)
    assert dict(restored_df.select("doc_id", "text").collect()) == stored_texts
