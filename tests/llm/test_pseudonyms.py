"""Tests for format-preserving pseudonymisation. All PII and secrets are synthetic."""

from __future__ import annotations

import re
import string
from datetime import date, datetime, timedelta
from ipaddress import IPv4Address

import pytest

from reelfold.llm.pseudonyms import pseudonymize, restore
from reelfold.llm.queries import PSEUDONYM_SECRET_CONF, pseudonymized_texts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    table,
    add_conflicting_columns,
)

CHAR_CLASS_TABLE = str.maketrans(
    string.digits + string.ascii_letters, "9" * 10 + "a" * 26 + "A" * 26
)


def passes_luhn(text):
    digits = [int(char) for char in reversed(text) if char.isdigit()]
    return (
        sum(sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)) % 10
        == 0
    )


def passes_mod_97(text):
    return (
        int(
            "".join(
                str(int(char, 36)) for char in (text[4:] + text[:4]).replace(" ", "")
            )
        )
        % 97
        == 1
    )


VALID_CARD_NUMBERS = [
    *filter(passes_luhn, map(str, range(4 * 10**15, 4 * 10**15 + 2000)))
]
VALUES = {
    "card": (
        [*VALID_CARD_NUMBERS, "5555-5555-5555-4444", "3782 822463 10005"],
        passes_luhn,
    ),
    "iban": (
        [
            "DE89370400440532013000",
            "GB82 WEST 1234 5698 7654 32",
            "FR1420041010050500013M02606",
        ],
        passes_mod_97,
    ),
    "phone": (
        ["+1 (084) 555-0127", "212.555.0199", "+44 20 7946 0958", "+4930901820"],
        bool,
    ),
    "ssn": (
        [f"{area:03}-01-0001" for area in range(1, 900) if area != 666],
        re.compile(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}").fullmatch,
    ),
    "ipv4": ([f"192.0.{octet}.{octet}" for octet in range(256)], IPv4Address),
    "date": (
        [str(date(1900, 1, 1) + timedelta(days)) for days in range(0, 73049, 184)],
        date.fromisoformat,
    ),
    "email": (["Jo.Doe+9@mail.example.com", "4111111111111111@example.org"], bool),
}


def rewritten(spark, texts, secret="made-up secret", step=pseudonymize):
    return step(documents(spark, texts), secret).collect()


@pytest.mark.parametrize("kind", VALUES)
def test_pseudonyms_are_valid_distinct_and_reversible(spark, kind):
    values, validator = VALUES[kind]
    texts = [f"<{value}>." for value in values]
    rows = rewritten(spark, texts)
    pseudonyms = [row.text[1:-2] for row in rows]
    assert all(row.pii_kinds == [kind] for row in rows) and all(
        map(validator, pseudonyms)
    )
    assert [pseudonym.translate(CHAR_CLASS_TABLE) for pseudonym in pseudonyms] == [
        value.translate(CHAR_CLASS_TABLE) for value in values
    ]
    assert len(set(pseudonyms)) == len(values) and not any(
        map(str.__eq__, values, pseudonyms)
    )
    assert [
        row.text for row in rewritten(spark, [row.text for row in rows], step=restore)
    ] == texts


def test_preserves_day_first_date_format(spark):
    dates = [date(1900, 1, 1) + timedelta(days) for days in range(0, 73049, 97)]
    dates += [date(year, 2, 29) for year in range(1904, 2100, 4)]
    texts = sorted({f"{day:%d/%m/%Y}" for day in dates if day.day > 12})
    invalid_dates = "31/04/2001 29/02/1900 13/13/2001"
    *rows, invalid_row = rewritten(spark, [*texts, invalid_dates])
    pseudonyms = [row.text for row in rows]
    assert all(
        row.pii_kinds == ["date"] and datetime.strptime(row.text, "%d/%m/%Y").day > 12
        for row in rows
    )
    assert (
        len(set(pseudonyms)) == len(texts)
        and sum(map(str.__eq__, texts, pseudonyms)) < 5
    )
    assert [row.text for row in rewritten(spark, pseudonyms, step=restore)] == texts
    assert invalid_row.text == invalid_dates


def test_preserves_format_of_dates_with_month_names(spark):
    dates = [date(1900, 1, 1) + timedelta(days) for days in range(0, 73049, 331)] + [
        date(1984, 2, 29)
    ]
    date_formats = {
        "%d %B %Y": "%-d %B %Y",
        "%B %d, %Y": "%B %d, %Y",
        "%d %b %Y": "%d %b %Y",
        "%b %d, %Y": "%b %-d, %Y",
    }
    texts = ["; ".join(map(day.strftime, date_formats.values())) for day in dates]
    invalid_dates = "31 April 2001, 29 Feb 1900, May 0, 2001, 5 Mayday 2001, 5 May 1850, 105 May 2001"
    *rows, invalid_row = rewritten(spark, [*texts, invalid_dates])
    for text, row in zip(texts, rows, strict=True):
        parsed = [*map(datetime.strptime, row.text.split("; "), date_formats)]
        assert (
            parsed[0] == parsed[1]
            and parsed[2] == parsed[3]
            and row.pii_kinds == ["date"] * 4
        )
        assert row.text != text and row.text.translate(
            CHAR_CLASS_TABLE
        ) == text.translate(CHAR_CLASS_TABLE)
    assert [
        row.text for row in rewritten(spark, [row.text for row in rows], step=restore)
    ] == texts
    assert invalid_row.text == invalid_dates


def test_pseudonyms_are_consistent_across_documents_and_formats(spark):
    texts = [
        "4111111111111111 +1 (212) 555-0199 1984-02-29T10:00",
        "é " * 50_000 + "4111 1111 1111 1111, 212-555-0199, 29.02.1984, 02/29/1984",
    ]
    first, second = (row.text for row in rewritten(spark, texts))
    card, phone, day_first_date, month_first_date = second.removeprefix(
        "é " * 50_000
    ).split(", ")
    day, month, year = day_first_date.split(".")
    assert (
        first
        == f"{card.replace(' ', '')} +1 ({phone[:3]}) {phone[4:]} {year}-{month}-{day}T10:00"
        != texts[0]
    )
    assert month_first_date == f"{month}/{day}/{year}"
    assert rewritten(spark, texts[:1], "another made-up secret")[0].text != first


def test_invalid_values_and_edge_case_rows_are_unchanged(spark):
    invalid_values = "4111111111111112 0000000000000000 256.1.1.1 01.2.3.4 1.2.3.4.5 2023-02-29 1850-01-01 666-01-0001 v4.0 a@b"
    texts = [
        *EDGE_CASE_TEXTS,
        invalid_values,
        invalid_values,
        "DE88370400440532013000 f4111111111111111 0.4111111111111111",
        "9" * 50_000,
    ]
    result_df = pseudonymize(
        add_conflicting_columns(
            documents(spark, texts), "pii_kinds row found digits values kinds"
        ),
        "made up",
    )
    assert [(row.text, row.pii_kinds, row.row) for row in result_df.collect()] == [
        (text, [], "clash") for text in texts
    ]
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(result_df))
    assert not rewritten(spark, [])


def test_sample_corpus_pii_is_replaced_and_restored(spark, sample_dir, configure):
    configure({PSEUDONYM_SECRET_CONF: "made-up secret"})
    originals = {row["doc_id"]: row["text"] for row in table(sample_dir, "documents")}
    result_df = pseudonymized_texts(spark, sample_dir)
    for row in result_df.collect():
        pii_values = re.findall(
            r"\S+@\S+|\+1 \(\d+\) [\d-]+|(?:\d+\.){3}\d+", originals[row.doc_id]
        )
        pii_values += filter(
            passes_luhn, re.findall(r"\b[2-6]\d{15}\b", originals[row.doc_id])
        )
        assert row.n_replaced == len(pii_values) and not any(
            value in row.text for value in pii_values
        )
        assert (row.text == originals[row.doc_id]) == (not pii_values)
    assert {
        row.doc_id: row.text for row in restore(result_df, "made-up secret").collect()
    } == originals
