"""Tests for PII detection and pseudonymization. All names, numbers and secrets are synthetic."""

import datetime
import ipaddress
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from streamtables.llm import queries, tables
from streamtables.llm.entities import (
    GIVEN_NAMES,
    find_mentions,
    iban_remainder,
    luhn_remainder,
)
from streamtables.llm.pseudonyms import pseudonymize
from streamtables.llm.surrogates import propose_surrogate, render
from tests.llm.corpora import make_documents, generate_prose, with_edge_case_rows
from tests.support import collect_sorted_rows

KEY = b"made up for the tests"
EXAMPLES = [
    ("email", "Write to <{}>.", "Ann.Lee+x7@mail3.example.com"),
    ("phone", "Call +1 {}, please", "(584) 555-0153"),
    ("phone", "Tel. +44 {}.", "20 7946 0958"),
    ("phone", "Tel. 0{}", "30 12345678"),
    ("phone", "Appelez le 0{}.", "6 39 98 12 34"),
    ("card", "{}!!", "4111 1111 1111 1111"),
    ("card", "mistyped {}.", "4111111111111112"),
    ("iban", "Pay {} today", "DE89 3704 0044 0532 0130 00"),
    ("national_id", "SSN {}", "078-05-1120"),
    ("ipv4", "from {}.", "192.0.2.146"),
    ("ipv6", "via {} only", "2001:db8::8a2e:370:7334"),
    ("secret", 'token = "{}"', "00ff00ff00ff00ff00ff"),
    ("secret", "PASSWORD={}.", "hunter2hunter2"),
    ("secret", "key AKIA{}", "EXAMPLE0EXAMPLE0"),
    ("secret", "db://reader:{}@db.example.com/shop", "made-up-1"),
    ("secret", "Authorization: Bearer {}", "made0up0for0this0test"),
    ("secret", "Bearer eyJhbGciOiJub25lIn0.eyJ{}", "tYWRlIjoidXAifQ.bWFkZSB1cA"),
    (
        "secret",
        "-----BEGIN PRIVATE KEY-----\n{}\n-----END PRIVATE KEY-----",
        "bWFkZSB1\ncCBrZXk=",
    ),
    ("device", "MAC: {}.", "00:00:5E:00:53:AF"),
    ("address", "at {} Street", "12 Nowhere"),
    ("address", "in der {}, Plento", "Nirgendstraße 12a"),
    ("address", "Die {} liegt nah", "Zorvik-Dulmar-Allee 7"),
    ("address", "zur {}.", "Plentoer Str. 105"),
    ("address", "au {} à Plento", "12, rue de la Nulle"),
    ("address", "en la {} de Plento", "Calle de los Nadies, 14"),
]
FRAGMENTS = [
    *(entity for _, _, entity in EXAMPLES),
    "Dr. Ab",
    "pwd=",
    "://a:",
    "Surname: ",
]


def extract_mentions(text):
    return [(m.kind, text[m.start : m.end]) for m in find_mentions(pa.array([text]))[0]]


def generate_pseudonyms(text, key=KEY, attempt=0):
    return [
        render(
            kind, text[start:end], propose_surrogate(key, kind, value, role, attempt)
        )
        for start, end, kind, value, role in find_mentions(pa.array([text]))[0]
    ]


def shape(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", text)))


@pytest.mark.parametrize(("kind", "context", "entity"), EXAMPLES)
def test_surrogate_depends_on_key_and_preserves_type_and_format(kind, context, entity):
    text = context.format(entity)
    assert extract_mentions(text) == [(kind, entity)]
    (surrogate,) = generate_pseudonyms(text)
    assert (
        len(
            {
                entity,
                surrogate,
                *generate_pseudonyms(text, b"other"),
                *generate_pseudonyms(text, attempt=9),
            }
        )
        == 4
    )
    assert extract_mentions(context.format(surrogate)) == [(kind, surrogate)]
    if kind.startswith("ip"):
        assert ipaddress.ip_address(surrogate).version == int(kind[-1])
    elif kind == "device":
        assert re.fullmatch("([0-9A-F]{2}:){5}[0-9A-F]{2}", surrogate)
    elif kind != "secret":
        assert shape(surrogate) == shape(entity)
    assert kind != "card" or luhn_remainder(surrogate.replace(" ", "")) == 0
    assert kind != "iban" or iban_remainder(surrogate.replace(" ", "")) == 1


@pytest.mark.parametrize(
    "text",
    [
        "Version 2.0. On 2024-03-05 at 10:30:15, pi was 3.1415926535897932 in 1.2.3.4.5.",
        "From 1999-2005, 250-1000 people paid $1,234,567 at 1709630000000 for std::vector.",
        "The secret: patience. New York Times, a @ sign and 999.1.1.1.",
        "My name is not known. Bearer of 04-11-23-35-41-48, see http://example.com:8080/@home.",
        "Die Straße 66, an Dieser Straße 3 Häuser, la rue Haute, 01 02 03 04 05 06.",
        "Released 1984-03-27 by a stubborn 1984-03-28 team, and born 31.02.1990.",
    ],
)
def test_no_false_positives_in_ordinary_text(text):
    assert extract_mentions(text) == []


def test_name_surrogates_preserve_gender_and_script():
    anna, _, john, _, olga, ivanova, kwame, _ = generate_pseudonyms(
        "Anna Quill met John O'Dell, Ольга Иванова and Mr. Kwame Obeng."
    )
    assert anna in set(GIVEN_NAMES["LATIN", "female"].split()) - {"Anna"}
    assert john in set(GIVEN_NAMES["LATIN", "male"].split()) - {"John"}
    assert olga in set(GIVEN_NAMES["CYRILLIC", "female"].split()) - {"Ольга"}
    assert re.fullmatch("[А-Я][а-я]{3}ова", ivanova) and ivanova != "Иванова"
    assert kwame.endswith("us")


@pytest.mark.parametrize(
    ("text", "names"),
    [
        ("My name is Zorvik Dulmar. Ask for DULMAR.", ["Zorvik", "Dulmar", "DULMAR"]),
        ("Je m’appelle Ysoline, de Lyon.", ["Ysoline"]),
        ("Mein Name ist Dr. Quendt.", ["Quendt"]),
        ("Меня зовут Злата.", ["Злата"]),
        ("First name: Zorvik\nSurname: Dulmar\nTown: Plento", ["Zorvik", "Dulmar"]),
        (
            "Ask Zorvik K. Dulmar (zdulmar7@example.com) in New York.",
            ["Zorvik", "Dulmar"],
        ),
        ("Dr. Anna van der Quill spoke. Quill left.", ["Anna", "Quill", "Quill"]),
        ("Maria de la Dulma y Frau von Quendt", ["Maria", "Dulma", "Quendt"]),
        ("Herr Quendt von der Firma", ["Quendt"]),
        ("Customer Service: customer.service@example.com", []),
    ],
)
def test_detects_unlisted_names_from_context_or_email_address(text, names):
    assert [
        mention_text for kind, mention_text in extract_mentions(text) if kind == "name"
    ] == names


def test_unlisted_name_surrogate_preserves_gender_suffix():
    zlata, ilario = generate_pseudonyms("Меня зовут Злата. Me llamo Ilario.")
    assert re.fullmatch("[А-Я][а-я]{3}а", zlata) and zlata != "Злата"
    assert re.fullmatch("[A-Z][a-z]{4}o", ilario) and ilario != "Ilario"


def test_unlisted_name_surrogate_matches_email_local_part():
    given_name, family_name, email = generate_pseudonyms(
        "Zorvika Dulmar <zorvika.dulmar@example.com>"
    )
    assert email.startswith(f"{given_name}.{family_name}@".lower())


def test_email_surrogate_is_consistent_with_owner_name_and_domain():
    text = "Anna Quill <anna.quill@example.com>, cc john@example.com"
    given_name, family_name, owner_email, other_email = generate_pseudonyms(text)
    assert (
        owner_email
        == f"{given_name}.{family_name}@{other_email.partition('@')[2]}".lower()
    )


def test_birth_date_surrogate_is_consistent_across_formats():
    iso, german, american = generate_pseudonyms(
        "Born on 1984-03-27, geboren am 27.03.1984, DOB: 3/27/1984"
    )
    surrogate = datetime.date.fromisoformat(iso)
    assert surrogate.year == 1984 and iso != "1984-03-27"
    assert (german, american) == (
        f"{surrogate:%d.%m.%Y}",
        f"{surrogate.month}/{surrogate.day}/1984",
    )


@pytest.mark.parametrize("layout", ["born %Y-%m-%d", "née le %d/%m/%Y"])
def test_birth_dates_are_permuted_within_year(spark, layout):
    year_start = datetime.date(1988, 1, 1)
    originals = [
        (year_start + datetime.timedelta(days)).strftime(layout) for days in range(366)
    ]
    permuted = dict(
        collect_sorted_rows(
            pseudonymize(make_documents(spark, list(enumerate(originals))), KEY)
        )
    )
    assert sorted(permuted.values()) == sorted(originals)
    assert all(permuted[doc_id] != text for doc_id, text in enumerate(originals))


@settings(deadline=None, database=None)
@given(st.lists(st.text(max_size=4) | st.sampled_from(FRAGMENTS)))
def test_mentions_never_overlap_and_all_have_surrogates(fragments):
    text = "".join(fragments)
    (mentions,) = find_mentions(pa.array([text]))
    assert all(a.end <= b.start for a, b in zip(mentions, mentions[1:]))
    assert all(generate_pseudonyms(text))


def test_entity_variants_share_surrogate_across_documents(spark):
    rows = [
        (1, "é Anna Quill|ann@example.com|584-555-0153|QUILL"),
        (2, "漢 Ms Anna Quill|ANN@example.com|(584) 555 0153|Quill"),
    ]
    first, second = (
        [re.sub(r"\W|é|漢|Ms", "", part).lower() for part in text.split("|")]
        for _, text in collect_sorted_rows(
            pseudonymize(make_documents(spark, rows), KEY)
        )
    )
    assert first == second
    assert first[0].endswith(first[3]) and first[3] != "quill"


def test_surrogates_do_not_collide_in_small_value_space(spark):
    originals = [f"{letter}@example.com" for letter in "aeiou"]
    originals += [f"1.1.{n // 10}.{n % 10}" for n in range(100)]
    result_df = pseudonymize(make_documents(spark, list(enumerate(originals * 2))), KEY)
    texts = [text for _, text in collect_sorted_rows(result_df)]
    assert texts[:105] == texts[105:]
    assert len(set(texts) - set(originals)) == 105


def test_preserves_edge_case_rows_and_replaces_only_pii(spark):
    clean_rows = with_edge_case_rows([generate_prose(1, 50)])
    long_text = generate_prose(2, 60_000)
    pii_rows = [(None, "a@example.com"), *[(0, f"{long_text} a@example.com")] * 2]
    (surrogate,) = generate_pseudonyms("a@example.com")
    docs_df = make_documents(
        spark, clean_rows + pii_rows, clashing=("document", "edits", "mentions")
    )

    expected = clean_rows + [
        (doc_id, text.replace("a@example.com", surrogate)) for doc_id, text in pii_rows
    ]
    actual = collect_sorted_rows(pseudonymize(docs_df, KEY))
    assert Counter(actual) == Counter((*row, *["extra"] * 3) for row in expected)
    assert pseudonymize(docs_df.limit(0), KEY, "spans").count() == 0


def test_replaces_all_contact_details_and_card_numbers_in_sample(spark, medium_dir):
    pii_pattern = re.compile(
        r"(?i)[\w.]+@[\w.]+\w|\d+\.\d+\.\d+\.\d+|\d{16}|555-\d{4}|[0-9a-f]{18,}"
    )
    originals = dict(
        collect_sorted_rows(
            tables.read_documents(spark, medium_dir).select("doc_id", "text")
        )
    )
    for row in queries.pii_surrogates(spark, medium_dir).collect():
        original = originals.pop(row.doc_id)
        assert not any(entity in row.text for entity in pii_pattern.findall(original))
        assert (row.text == original) == (row.n_replaced == 0)
        assert (
            row.text == original or pii_pattern.search(original) or "AKIA" in original
        )
    assert not originals
