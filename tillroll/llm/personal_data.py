"""Find e-mail addresses, IP addresses, payment cards and phone numbers, disguised ones included.

Detectors run over the text as it stands.  Texts that hold look-alike letters,
spelled digits or written-out "at" and "dot" are also normalised by a rewriting
pass that remembers where every character came from; what the detectors then
find is reported at its place in the original text.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.spans import Span, span_columns
from tillroll.llm.tables import read_corpus_table

KINDS = ["email", "ip", "card", "phone"]

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# From the first digit of a run only; a search that starts with a plain class is fast.
IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGITS = re.compile(r"[^0-9]+")


def emails(text: str) -> Iterator[Span]:
    """Addresses, found from their ``@`` outwards, so that long words cost no retries."""
    done, at = 0, text.find("@")
    while at >= 0:
        start, reach = at, 64
        while True:  # back over the local part, at most to the last match
            edge = max(done, at - reach)
            start = edge + len(text[edge:at].rstrip(LOCAL_PART))
            if start > edge or edge == done:
                break
            reach *= 2
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield "email", start, domain.end()
            done = domain.end()
        at = text.find("@", max(done, at + 1))


def passes_luhn(digits: str) -> bool:
    """The check-digit test of payment cards."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def detect(text: str) -> list[Span]:
    """All identifiers in ``text`` as written, by kind and start."""
    spans = list(emails(text)) if "@" in text else []
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            spans.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := NOT_DIGITS.sub("", m[0])) <= 19 and passes_luhn(digits):
            spans.append(("card", *m.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(NOT_DIGITS.sub("", m[0])) <= 15]
    return spans


# Letters of other scripts that look like the Latin letter after them.
LOOK_ALIKES = dict(
    zip("аеорсухіјѕԁһԛԝАВЕКМНОРСТУХІЈЅαοινΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aeopcyxijsdhqwABEKMHOPCTYXIJSaoivABEZHIKMNOPTYX", strict=True)
)
# Full-width forms of the printable ASCII characters.
FULL_WIDTH = {chr(c + 0xFEE0): chr(c) for c in range(0x21, 0x7F)}
# Characters without width.
HIDDEN = dict.fromkeys("­​‌‍⁠﻿", "")
CHARACTERS = LOOK_ALIKES | FULL_WIDTH | HIDDEN

SPELLED = dict(zip("zero one two three four five six seven eight nine".split(), "0123456789")) | {"oh": "0"}

_DIGIT = "(?:" + "|".join(SPELLED) + ")"
_BRACKET_DOT = r"\ ?[\[({]\ ?(?:dot|\.)\ ?[\])}]\ ?"
_DOT = rf"(?:{_BRACKET_DOT}|\ dot\ |\.)"
_LABEL = "[a-z0-9-]{1,63}"
# Assigned country codes and common generic domains; codes in other scripts are written xn--...
TOP_LEVEL = (
    "ac ad ae af ag ai al am ao aq ar as at au aw ax az ba bb bd be bf bg bh bi bj bm bn bo br bs bt bv bw by bz ca cc cd cf cg "
    "ch ci ck cl cm cn co cr cu cv cw cx cy cz de dj dk dm do dz ec ee eg er es et eu fi fj fk fm fo fr ga gb gd ge gf gg gh gi "
    "gl gm gn gp gq gr gs gt gu gw gy hk hm hn hr ht hu id ie il im in io iq ir is it je jm jo jp ke kg kh ki km kn kp kr kw ky "
    "kz la lb lc li lk lr ls lt lu lv ly ma mc md me mg mh mk ml mm mn mo mp mq mr ms mt mu mv mw mx my mz na nc ne nf ng ni nl "
    "no np nr nu nz om pa pe pf pg ph pk pl pm pn pr ps pt pw py qa re ro rs ru rw sa sb sc sd se sg sh si sj sk sl sm sn so sr "
    "ss st su sv sx sy sz tc td tf tg th tj tk tl tm tn to tr tt tv tw tz ua ug uk us uy uz va vc ve vg vi vn vu wf ws ye yt za "
    "zm zw com org net edu gov mil int info biz name pro mobi aero asia cat coop jobs museum post tel travel academy agency app "
    "art bank berlin blog business cafe care center church city cloud club codes community company consulting design dev digital "
    "email energy events expert family finance fun fund global group guru health help host house icu law legal life link live "
    "london ltd media money network news nyc one online page paris photography press school services shop site social software "
    "solutions space store studio support systems team tech technology tips today tools top training university vip website "
    "wiki work works world xyz zone"
).split()
# Bare words count as "at" and "dot" only where they spell out a host under one of these.  "The dot in" and
# "this.it is" are prose: there, an ending that is also an English word follows "the" or the like.
_WORD_ENDING = r"(?:am|as|at|be|by|do|in|is|it|me|my|no|so|to|us|one|online|today|work|works)\b"
_PROSE = rf"(?:the|this|that|each|every)(?:\ dot\ |\.){_WORD_ENDING}"
_HOST = rf"(?!{_PROSE}){_LABEL}(?:{_DOT}{_LABEL}){{0,3}}?{_DOT}(?:{'|'.join(TOP_LEVEL)}|xn--[a-z0-9-]+)\b"
REWRITES = re.compile(
    rf"""
    (?P<character>[{"".join(CHARACTERS)}])
    | (?P<at>\ ?[\[({{<]\ ?(?:at|@)\ ?[\])}}>]\ ?|\ at\ (?={_HOST}))
    | (?P<dot>{_BRACKET_DOT}|\ dot\ (?=[a-z0-9]))
    | \b(?P<digit>{_DIGIT})\b(?:[\ -](?={_DIGIT}\b))?
    | \b(?P<plus>plus)\ (?={_DIGIT}\b|[0-9])
    """,
    re.X | re.I,
)
# "Meet me at home.in the end" lacks a blank after its full stop.  Such a find counts only behind a word about writing.
UNSPACED_STOP = re.compile(rf"[a-z]+\ at\ [a-z]+\.{_WORD_ENDING}(?=\ [a-z])", re.I)
WRITING = re.compile(r"\b(?:e-?mails?|mail|write|writes|contact|address|reach|send|sent)\b", re.I)
BRACKETED = re.compile(r"[\[({<] ?(?:[aA][tT]|@|[dD][oO][tT]|\.) ?[\])}>]")
# Characters to rewrite, and letters that match s or i without regard to case but do not become them in lower case.
ODD_CHARACTERS = re.compile(f"[{''.join(CHARACTERS)}ſıİ]")
# The other rewrites, in lower-case text.  A spelled digit alone changes no identifier; it takes another digit beside it.
AT_HOST = re.compile(rf" at (?={_HOST})")
PLUS_DIGIT = re.compile(rf"plus (?:[0-9]|{_DIGIT}\b)")
SPELLED_FIRST = re.compile(rf"{_DIGIT}[ ().-]+(?:[0-9]|{_DIGIT}\b)")
SPELLED_LAST = re.compile(rf"[0-9][ ().-]+{_DIGIT}\b")


def may_be_disguised(text: str) -> bool:
    """Whether ``text`` holds anything that a rewrite could turn into an identifier; most texts do not."""
    if BRACKETED.search(text) or not text.isascii() and ODD_CHARACTERS.search(text):
        return True
    low = text.lower()
    if " dot " in low or AT_HOST.search(low) or PLUS_DIGIT.search(low):
        return True
    return bool(SPELLED_FIRST.search(low) or SPELLED_LAST.search(low))


def rewrite(text: str) -> tuple[str, list[int], list[tuple[int, int]]]:
    """The normalised text, where its parts start, and the original span of each part.

    Copied parts and rewritten parts take turns, beginning with a copied one.
    """
    parts, origins, done = [], [], 0
    for m in REWRITES.finditer(text):
        kind = m.lastgroup
        new = {"at": "@", "dot": ".", "plus": "+"}.get(kind) if kind in ("at", "dot", "plus") else None
        if new is None:
            new = CHARACTERS.get(m[0], m[0]) if kind == "character" else SPELLED.get(m["digit"].lower(), m[0])
        parts += [text[done : m.start()], new]
        origins += [(done, m.start()), m.span()]
        done = m.end()
    parts.append(text[done:])
    origins.append((done, len(text)))
    starts, at = [], 0
    for part in parts:
        starts.append(at)
        at += len(part)
    return "".join(parts), starts, origins


def disguised(text: str, base: list[Span]) -> list[Span]:
    """Identifiers that only the normalised text shows, at their places in ``text``.

    A find must stand apart from other letters and digits, contain something
    rewritten, and not overlap a span of its kind in ``base``.
    """
    plain, starts, origins = rewrite(text)
    found = []
    for kind, start, end in detect(plain):
        if plain[start - 1 : start].isalnum() or plain[end : end + 1].isalnum():
            continue
        first, last = bisect_right(starts, start) - 1, bisect_right(starts, end - 1) - 1
        if first == last and first % 2 == 0:
            continue  # as written
        begin = origins[first][0] + (start - starts[first] if first % 2 == 0 else 0)
        finish = origins[last][0] + end - starts[last] if last % 2 == 0 else origins[last][1]
        finish -= len(text[begin:finish]) - len(text[begin:finish].rstrip())
        stop = UNSPACED_STOP.match(text, begin)
        if stop and stop.end() == finish and not WRITING.search(text, max(0, begin - 40), begin):
            continue
        if all(k != kind or finish <= s or e <= begin for k, s, e in base):
            found.append((kind, begin, finish))
    return found


def find_personal_data(texts: pa.Array) -> Iterator[tuple[list[Span], list[Span]]]:
    """The spans as written, and all spans, of each text; a null text has none."""
    order = {kind: i for i, kind in enumerate(KINDS)}
    for value in texts:
        text = value.as_py() or ""
        base = detect(text)
        more = disguised(text, base) if may_be_disguised(text) else []
        yield base, sorted(base + more, key=lambda s: (order[s[0]], s[1]))


def tag_personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` with counts and places of personal data in ``text``.

    Counts and ``base_sha256`` cover identifiers as written; ``spans`` also
    lists disguised ones.  Null and empty texts have none.  Other columns are
    ignored.
    """
    return span_columns(docs, find_personal_data, KINDS)


def run_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag personal data in every document."""
    return tag_personal_data(read_corpus_table(spark, data_dir, "documents"))
