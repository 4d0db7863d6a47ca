"""Detectors of personal data and secrets against their patterns; all identifiers here are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tillroll.llm import personal_data, secrets

PARTS = [
    "token", " = ", "'", '"', ":", "AKIA", "ABCDEF0123", "deadbeef", "0123456789", "a.b", "api_key", "API-KEY", " ", "\n", "@", "é",
    "x.com", ".", "+1 ", "4845168114407329", "-", "555 1234", "1.2.3.4", "256.1.1.1", "=", "ſecret", "password",
]
ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)


def made_texts(n: int) -> list[str]:
    draw = random.Random(7)
    return ["".join(draw.choice(PARTS) for _ in range(draw.randint(1, 60))) for _ in range(n)] + ["", "a" * 3_000 + "@b.c", "f" * 5_000]


def test_secrets_equal_their_patterns():
    texts = made_texts(2_000)
    for text, (base, _) in zip(texts, secrets.find_secrets(pa.array(texts)), strict=True):
        want = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
        want += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        want += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        assert base == [(kind, start, end) for start, _, kind, end in sorted(want)]


def test_every_rule_gives_the_places_of_its_matches():
    parts = PARTS + ["ghp_", "gho_x", "Ab3" * 12, "xoxb-", "12-ab-34", "eyJ", "eyJhbGciOi", ".eyJ", "-----", "BEGIN ", "PRIVATE KEY", "日本"]
    draw = random.Random(5)
    texts = ["".join(draw.choice(parts) for _ in range(draw.randint(1, 40))) for _ in range(500)]
    texts += ["é ghp_xghp_" + "a" * 36, "-----BEGIN RSA PRIVATE KEY-----", "eyJhbGciOiJI.eyJzdWIiOiIx.c2ln"]
    seen = set()
    for text, (_, spans) in zip(texts, secrets.find_secrets(pa.array(texts)), strict=True):
        begins, bits = secrets.scanner().scan(np.frombuffer(text.encode(), np.uint8))
        for number, (kind, (pattern, group, least)) in enumerate(secrets.RULES.items()):
            want = [m.span() for m in re.finditer(pattern, text, re.A) if len(m[group]) >= least]
            assert [s[1:] for s in spans if s[0] == kind] == want
            assert {len(text[:start].encode()) for start, _ in want} <= set(begins[(bits >> number & 1) == 1].tolist())
            seen |= {kind} if want else set()
    assert seen == set(secrets.RULES)


def test_addresses_and_numbers_equal_their_patterns():
    texts = made_texts(2_000)
    for text, (base, _) in zip(texts, personal_data.find_personal_data(pa.array(texts)), strict=True):
        mails = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        hosts = [m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) < 256 for p in m[0].split("."))]
        assert [s[1:] for s in base if s[0] == "email"] == mails
        assert [s[1:] for s in base if s[0] == "ip"] == hosts


def luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def test_cards_and_phones_equal_their_patterns():
    # Made-up numbers that pass the check-digit test, cut up and joined to other digits.
    parts = ["4845168114407329", "4845-1681-1440-7329", "4845 1681 1440 7329", "378282246310005", "+", "+1 ", "+44 20 ", "+49-", "(0)", " ", "-", ".", "12", "0", "5551234", "a", "٣"]
    draw = random.Random(13)
    seen = Counter()
    for _ in range(20_000):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(1, 12)))
        digits = lambda m: re.sub("[^0-9]", "", m[0])
        cards = [m.span() for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 13 <= len(digits(m)) <= 19 and luhn(digits(m))]
        phones = [m.span() for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m)) <= 15]
        base = personal_data.detect(text)
        assert [s[1:] for s in base if s[0] == "card"] == cards
        assert [s[1:] for s in base if s[0] == "phone"] == phones
        seen.update(card=len(cards), phone=len(phones))
    assert min(seen["card"], seen["phone"]) > 1_000


@pytest.mark.parametrize("text, kind, found", [
    ("mail john.doe (at) example (dot) com now", "email", "john.doe (at) example (dot) com"),
    ("write to bob at mail dot example dot org", "email", "bob at mail dot example dot org"),
    ("pаypal@exаmple.com", "email", "pаypal@exаmple.com"),
    ("call plus one four one five five five five one two three four", "phone", "plus one four one five five five five one two three four"),
    ("１９２.168.1.1 here", "ip", "１９２.168.1.1"),
    ("john.doe at example.com", "email", "john.doe at example.com"),
    ("plus 49 170 1234567", "phone", "plus 49 170 1234567"),
    ("+1 415 five five 5 one two 3 4", "phone", "+1 415 five five 5 one two 3 4"),
    ("ask maria at firma dot ch today", "email", "maria at firma dot ch"),
    ("meet me at home.in the end", None, None),
    ("they arrive at work.So we left", None, None),
    ("saw you at noon.no one else", None, None),
    ("write to maria at firma.in before noon", "email", "maria at firma.in"),
    ("ask j.doe at firma.in before noon", "email", "j.doe at firma.in"),
    ("look at the dot on it", None, None),
    ("look at the dot in it", None, None),
    ("meet at noon dot dot dot, one two three", None, None),
])
def test_disguises_are_found_in_place(text, kind, found):
    (_, spans), = personal_data.find_personal_data(pa.array([text]))
    assert [(k, text[a:b]) for k, a, b in spans] == ([(kind, found)] if kind else [])


@pytest.mark.parametrize("domain", "ch nl it pl ca au jp in br at co.nz info shop online com xn--p1ai".split())
def test_spelled_hosts_of_all_countries(domain):
    for text in (f"maria at firma dot {domain.replace('.', ' dot ')}", f"maria at firma (dot) {domain}", f"maria at firma.{domain}"):
        (_, spans), = personal_data.find_personal_data(pa.array([text]))
        assert spans == [("email", 0, len(text))]


def test_no_disguise_is_passed_over():
    parts = [
        " ", " ", " ", "-", ".", "(", ")", "+", "@", " at ", " AT ", "[at]", "(dot)", " dot ", "plus ", "one", "Two", "ſeven", "fıve", "oh",
        "5", "170", "4155", "а", "１", "\u200b", "bob", "example.com", "mail", "org", "\n", "é",
    ]
    draw = random.Random(11)
    hidden = 0
    for _ in range(60_000):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(3, 24)))
        if personal_data.disguised(text, personal_data.detect(text)):
            hidden += 1
            assert personal_data.may_be_disguised(text), text
    assert hidden > 1_000


def test_tables(docs, no_docs, spark, texts):
    for tag in (personal_data.tag_personal_data, secrets.tag_secrets):
        assert tag(docs).count() == len(texts) and tag(no_docs).count() == 0
    row = spark.createDataFrame([(1, 'x token = "0123456789abcdef0123" y', 5)], "doc_id long, text string, n_chars long")
    assert secrets.redact_secrets(row).first() == (1, "x [secret]\" y", 13)
