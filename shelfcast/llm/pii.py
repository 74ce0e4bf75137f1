"""Personal data in plain and in disguised form, as spans of the original text.

Addresses and numbers are found as they stand. A second pass rewrites disguises first:
look-alike characters, spelled digits, and "at" and "dot" written out. It keeps, for each
character that it writes, where that came from, so that what is found in the rewritten
text maps back to the characters of the source.
"""

from __future__ import annotations

import bisect
import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone"]
Span = tuple[str, int, int]

LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Digits as words in English, German, French and Spanish.
SPELLED = {
    "zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9",
    "null": "0", "eins": "1", "zwei": "2", "drei": "3", "vier": "4", "fünf": "5", "sechs": "6", "sieben": "7", "acht": "8", "neun": "9",
    "zéro": "0", "un": "1", "deux": "2", "trois": "3", "quatre": "4", "cinq": "5", "sept": "7", "huit": "8", "neuf": "9",
    "cero": "0", "uno": "1", "dos": "2", "tres": "3", "cuatro": "4", "cinco": "5", "seis": "6", "siete": "7", "ocho": "8", "nueve": "9",
}
# Cyrillic and Greek letters that look like Latin ones.
LOOKALIKES = dict(zip("аеорсухіјѕАВЕКМНОРСТХІοαινΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aeopcyxijsABEKMHOPCTXIoaivABEZHIKMNOPTYX", strict=True))
INVISIBLE = "­​‌‍⁠﻿"
# Characters beyond the Latin ones, and the soft hyphen among those.
ODD = r"[^\x00-\xac\xae-ɏ]"
DIGIT_WORD = "(?:" + "|".join(SPELLED) + ")"
AT = r"\s*[\[({<]\s*(?:at|@)\s*[\])}>]\s*"
DOT = r"\s*[\[({<]\s*(?:dot|\.)\s*[\])}>]\s*"
# A bare " at " or " dot " is a disguise only in a whole address that ends in a common top-level domain.
TOP_LEVEL = "(?:com|org|net|edu|gov|info|biz|io|ai|app|dev|eu|de|fr|es|it|uk|us|ch|at|nl|pl)"
BARE_ADDRESS = (r"(?<![\w.%+-])[\w%+-]+(?:(?: dot |\.)[\w%+-]+)*(?: at |" + AT + r"|@)"
                r"(?:[\w-]+(?: dot |" + DOT + r"|\.))+" + TOP_LEVEL + r"\b")
DISGUISE = re.compile(
    rf"(?P<at>{AT})|(?P<dot>{DOT})|(?P<digits>\b{DIGIT_WORD}(?:[ ,.-]{{1,2}}{DIGIT_WORD})+\b)|(?P<plus>\bplus (?={DIGIT_WORD}\b|[0-9]))"
    rf"|(?P<odd>{ODD})", re.IGNORECASE)
BARE = re.compile(BARE_ADDRESS, re.IGNORECASE)
WORDS_IN_ADDRESS = re.compile(r" (at|dot) ", re.IGNORECASE)
# "look at example.com" is no address. A bare " at " before a plain domain needs a name with a digit or a mark
# before it, or one of these words (English, German, French, Spanish) before a name that is no pronoun.
CONTACT = re.compile(r"\b(?:write(?: to)?|e-?mails?(?: to| is)?|mail(?: to)?|contact|reach|address(?: is)?|schreib(?:en)?(?: an)?|kontakt"
                     r"|adresse|courriel|écrire à|correo|escribir a)[\s:]+$", re.IGNORECASE)
PRONOUN = re.compile(r"(?:me|us|him|her|them|it|you|uns|mich|nous|moi|nos)$", re.IGNORECASE)
SPOKEN_IP = re.compile(r"(?<![\w.])[0-9]{1,3}(?:(?: dot |\.)[0-9]{1,3}){3}(?![\w.]*[0-9])", re.IGNORECASE)
# Only texts with one of these can hold a disguise; Arrow searches a whole column for them. Each form that
# rewrite() handles needs one. Arrow's \s is narrower than Python's, and so is its \w.
SPACES = r"[\s\x0b\x1c-\x1f\x85\xa0]*"
HINTS = (ODD + r"|[\[({<]" + SPACES + r"(?:at|dot|@|\.)" + SPACES + r"[\])}>]| dot | at (?:[^ .]+\.)+" + TOP_LEVEL + r"\b"
         r"|\bplus (?:[0-9]|" + DIGIT_WORD + r"\b)|\b" + DIGIT_WORD + "[ ,.-]{1,2}" + DIGIT_WORD + r"\b")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Identifiers as they stand, by kind and place; those of one kind don't overlap."""
    spans: list[Span] = []
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and LOCAL_PART.match(text[start - 1]):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            spans.append(("email", start, end))
        at = text.find("@", max(at + 1, end))
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            spans.append(("ip", *m.span()))
    for kind, pattern, least, most in (("card", CARD, 16, 19), ("phone", PHONE, 8, 15)):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind == "phone" or passes_luhn(digits)):
                spans.append((kind, *m.span()))
    return spans


def look(char: str) -> str:
    """The plain characters that an unusual one stands for; none for invisible ones."""
    if char in INVISIBLE:
        return ""
    digit = unicodedata.decimal(char, None)
    if digit is not None:
        return str(digit)
    if unicodedata.category(char) == "Pd":
        return "-"
    plain = LOOKALIKES.get(char) or unicodedata.normalize("NFKC", char)
    return plain if plain.isascii() else char


def is_address(text: str, found: re.Match[str]) -> bool:
    """Whether a match of ``BARE`` is an address rather than a place to look at."""
    name, at, _ = found[0].lower().partition(" at ")
    if not at or " dot " in found[0].lower() or re.search(r"[0-9._%+@\[({<-]", name):
        return True
    return not PRONOUN.match(name) and bool(CONTACT.search(text, max(0, found.start() - 40), found.start()))


def rewrite(text: str) -> tuple[str, list[int], list[tuple[int, int, int]]]:
    """The text without disguises, where its parts begin, and each part's source.

    A part is (start, end, copied): source characters that were copied one to one, or
    that became the part as a whole.
    """
    edits: list[tuple[int, int, str]] = []
    spoken = [m for m in BARE.finditer(text) if is_address(text, m)]
    for address in [*spoken, *SPOKEN_IP.finditer(text)]:
        edits += [(address.start() + m.start(), address.start() + m.end(), "@" if m[1].lower() == "at" else ".")
                  for m in WORDS_IN_ADDRESS.finditer(address[0])]
    for m in DISGUISE.finditer(text):
        if m.lastgroup == "digits":
            edits += [(m.start() + w.start(), m.start() + w.end(), SPELLED.get(w[0].lower(), "")) for w in re.finditer(r"\w+|,", m[0])]
        else:
            edits.append((*m.span(), {"at": "@", "dot": ".", "plus": "+"}.get(m.lastgroup) or look(m[0])))
    out, begins, sources, done, length = [], [], [], 0, 0
    for start, end, new in [*sorted(edits), (len(text), len(text), "")]:
        if start < done:
            continue
        for part, source in ((text[done:start], (done, start, 1)), (new, (start, end, 0))):
            if part:
                out.append(part)
                begins.append(length)
                sources.append(source)
                length += len(part)
        done = end
    return "".join(out), begins, sources


def disguised_spans(text: str) -> list[Span]:
    """Identifiers that appear only once disguises are rewritten, as spans of ``text``."""
    plain, begins, sources = rewrite(text)
    found = []
    for kind, start, end in plain_spans(plain):
        first, last = bisect.bisect_right(begins, start) - 1, bisect.bisect_right(begins, end - 1) - 1
        if all(copied for _, _, copied in sources[first:last + 1]) and first == last:
            continue
        source, stop = sources[first], sources[last]
        found.append((kind, source[0] + (start - begins[first]) * source[2],
                      stop[0] + end - begins[last] if stop[2] else stop[1]))
    return found


def find_spans(text: str | None, hinted: bool = True) -> tuple[list[Span], list[Span]]:
    """Plain spans, and all spans: those and, if the text is hinted, the disguised ones that touch none of them."""
    base = plain_spans(text) if text else []
    more = [s for s in (disguised_spans(text) if text and hinted else []) if all(s[2] <= b[1] or s[1] >= b[2] for b in base)]
    def order(s: Span) -> tuple[int, int]:
        return KINDS.index(s[0]), s[1]
    return sorted(base, key=order), sorted(base + more, key=order)


def masked(text: str | None, spans: list[Span]) -> str | None:
    """The text with each span replaced by its kind in brackets; spans that overlap become one."""
    if not spans:
        return text
    out, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


SPAN_LIST = "array<struct<kind:string,start:int,end:int>>"


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the columns ``plain_pii``, ``pii`` (spans in code points, end exclusive) and ``masked_text``.

    Columns of these names are replaced. A null text has no spans and stays null; other
    columns and repeated rows pass through unchanged.
    """
    added = ["plain_pii", "pii", "masked_text"]
    kept = [c for c in docs.columns if c.lower() not in added]
    place = kept.index(text_col)
    schema = docs.select(*kept, *[F.lit(None).cast(t).alias(c) for c, t in zip(added, (SPAN_LIST, SPAN_LIST, "string"), strict=True)]).schema
    spans_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, hinted = batch.column(place).to_pylist(), pc.match_substring_regex(batch.column(place), HINTS, ignore_case=True)
            found = [find_spans(t, bool(h)) for t, h in zip(texts, hinted.to_pylist(), strict=True)]
            columns = [pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in f[k]] for f in found], spans_type)
                       for k in (0, 1)]
            columns.append(pa.array([masked(t, f[1]) for t, f in zip(texts, found, strict=True)], pa.string()))
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*kept, *added])

    return docs.select(*kept).mapInArrow(search, schema)


def count_of(kind: str) -> Column:
    """The number of plain identifiers of a kind."""
    return F.size(F.filter("plain_pii", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: plain identifiers by kind, a digest of their places, and all spans found."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    found = find_personal_data(docs)
    return found.select("doc_id", *[count_of(kind) for kind in KINDS], F.sha2(listed("plain_pii"), 256).alias("base_sha256"), listed("pii").alias("spans"))
