"""Test that pseudonyms preserve format and validity. All PII and keys here are synthetic."""

import datetime
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from footfall.llm.feistel import permute
from footfall.llm.pseudonyms import pseudonymize
from footfall.llm.settings import get_pseudonym_key
from tests.llm.made_up import DOCS_SCHEMA, EDGE_CASE_TEXTS

VALID_PII = {
    "card": ["4111111111111111", "4111 1111 1111 1111", "3782-822463-10005"],
    "iban": ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"],
    "ssn": ["078-05-1120", "667-01-0001"],
    "ip_address": ["192.0.2.17", "255.255.255.255"],
    "phone": ["+1 (212) 555-0142", "212-555-0142", "+44 20 7946 0958", "+493012345678"],
    "date": ["2024-02-29", "29.02.2024", "02/29/2024", "29/02/2024", "1900/01/01"],
    "email": [
        "Jo.Doe+1@mail7.example.com",
        "jo.doe+1@mail7.example.com",
        "éa.34@example.org",
    ],
}
NON_ISO_DATES = ["February 29, 2024", "29 Feb 2024", "2/29/2024"]
INVALID_PII = [
    "4111111111111112",
    "DE88370400440532013000",
    "666-05-1120 078-00-1120",
    "192.0.2.256 1.2.3.4.5",
    "2023-02-29 1900-02-29 31.04.2020 13/13/2020 February 30, 2020 0 May 2020",
    "x4111111111111111 0.4111111111111111 version 2.0, 555-0142 a@b",
]
ISO_DATES = [
    str(datetime.date(1999, 1, 1) + datetime.timedelta(days)) for days in range(600)
]
CARD_NUMBERS = [f"5500 0000 0000 {number:04d}" for number in range(1000)]
LONG_TEXT = "word " * 100_000 + "192.0.2.17, 4111111111111111 4111111111111111."


def is_luhn_valid(number):
    digits = [int(digit) for digit in re.findall(r"\d", number)][::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def shape(value):
    return re.sub("[0-9]", "9", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", value)))


@pytest.fixture(scope="module")
def treated(frame):
    texts = [value for values in VALID_PII.values() for value in values]
    texts += [f"é ({value})." for value in texts]
    texts += [
        *NON_ISO_DATES,
        *INVALID_PII,
        *ISO_DATES,
        *CARD_NUMBERS,
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        "2024-02-29T10:00",
    ]
    docs = frame(
        f"{DOCS_SCHEMA}, n_pseudonyms string",
        [(*row, "clash") for row in enumerate(texts)],
    )
    return {
        texts[row.doc_id]: row for row in pseudonymize(docs, "a test key").collect()
    }


@pytest.mark.parametrize("kind", VALID_PII)
def test_pseudonyms_preserve_format_and_are_consistent_across_documents(treated, kind):
    for value in VALID_PII[kind]:
        row = treated[value]
        assert (row.n_pseudonyms, row.pseudonym_kinds) == (1, [kind])
        assert row.text != value and shape(row.text) == shape(value)
        assert treated[f"é ({value})."].text == f"é ({row.text})."


def test_same_value_in_different_formats_maps_to_same_pseudonym(treated):
    def get_normalized(value):
        return re.sub(r"\W", "", treated[value].text).lower()[-10:]

    assert all(
        get_normalized(VALID_PII[kind][0]) == get_normalized(VALID_PII[kind][1])
        for kind in ("card", "phone", "email")
    )
    date_formats = [
        "%Y-%m-%d",
        "%d.%m.%Y",
        "%m/%d/%Y",
        "%d/%m/%Y",
        "%B %d, %Y",
        "%d %b %Y",
        "%m/%d/%Y",
    ]
    dates_with_formats = zip(VALID_PII["date"][:4] + NON_ISO_DATES, date_formats)
    parsed_dates = {
        datetime.datetime.strptime(treated[date].text, fmt)
        for date, fmt in dates_with_formats
    }
    assert len(parsed_dates) == 1
    assert treated["2024-02-29T10:00"].text == treated["2024-02-29"].text + "T10:00"


def test_pseudonyms_are_valid_and_distinct(treated):
    cards = {treated[card].text for card in CARD_NUMBERS if treated[card].n_pseudonyms}
    assert len(cards) == 100 and all(
        is_luhn_valid(card) and card[0] == "5" for card in cards
    )
    assert len(
        {datetime.date.fromisoformat(treated[day].text) for day in ISO_DATES}
    ) == len(ISO_DATES)
    assert max(map(int, treated["255.255.255.255"].text.split("."))) < 256
    assert treated["+44 20 7946 0958"].text.startswith("+44 ")
    for iban in (treated[value].text.replace(" ", "") for value in VALID_PII["iban"]):
        assert (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )


def test_invalid_values_and_edge_case_texts_are_unchanged(treated):
    for text in INVALID_PII + EDGE_CASE_TEXTS:
        assert (treated[text].text, treated[text].n_pseudonyms) == (text, 0)


def test_pseudonymizes_values_at_end_of_long_text(treated):
    ip_address = treated["192.0.2.17"].text
    card = treated["4111111111111111"].text
    assert (
        treated[LONG_TEXT].text == "word " * 100_000 + f"{ip_address}, {card} {card}."
    )


def test_pseudonyms_depend_on_key_and_need_no_python_udf_or_shuffle(frame, treated):
    docs = frame(DOCS_SCHEMA, [(1, "4111111111111111 192.0.2.17")] * 2)
    result = pseudonymize(docs, "another test key", kinds=("card",))
    first, second = (row.text.split() for row in result.collect())
    assert first == second and first[1] == "192.0.2.17"
    assert first[0] not in ("4111111111111111", treated["4111111111111111"].text)
    assert not re.search(
        "Python|Exchange", result._jdf.queryExecution().executedPlan().toString()
    )
    assert (
        pseudonymize(frame(DOCS_SCHEMA, []), "a test key", kinds=("ssn",)).count() == 0
    )


def test_warns_when_session_has_no_key(spark):
    with pytest.warns(UserWarning, match="anyone can undo"):
        assert get_pseudonym_key(spark.newSession()) != get_pseudonym_key(spark)


def test_feistel_network_permutes_entire_domain(frame):
    domain = [list(digits) for digits in product(range(7), range(10), range(3))]
    df = frame("digits array<int>", [(digits,) for digits in domain])
    permuted = permute(F.col("digits"), F.lit([7, 10, 3]), F.lit("key"))
    pairs = df.select("digits", permuted).collect()
    assert sorted(new for _, new in pairs) == domain
    assert sum(old == new for old, new in pairs) < 6
