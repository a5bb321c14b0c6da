"""Finding and masking personal data by expanding anchors.

One Aho-Corasick pass over a text finds anchors: at-signs, digits, plus signs, URL schemes and the words
that introduce an account or a credential. At each anchor a small parser reads outwards to the borders
of the item and checks it. The kinds, in the order in which spans are listed:

- ``email``: local part before an at-sign, dotted domain after it
- ``ip``: four dotted numbers up to 255
- ``card``: 13 to 19 digits, single spaces or hyphens between them, that pass the Luhn check
- ``phone``: a plus sign and 9 to 15 digits
- ``url``: a web address, which may name a person's page
- ``account``: any value after a word such as ``password`` or ``token`` and ``=`` or ``:``; after a word such as
  ``account`` or ``iban``, an IBAN with right check digits, a number of six digits or more, both also in groups
  and without a colon, or after ``=`` or ``:`` another value with a digit

Items of one kind never overlap; the leftmost wins, and a candidate that fails its check is passed over
whole. Null and empty texts have no items.
"""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsnap.llm.frames import map_texts

KINDS = ("email", "ip", "card", "phone", "url", "account")
SCHEMES = ("http://", "https://", "ftp://")
#: Words that introduce a credential, and those that introduce the number of an account or a document.
SECRETS = ("api_key", "apikey", "passwd", "password", "pwd", "secret", "token", "username")
#: Those that plain prose uses with a colon as well; a bare word of letters after it is no credential.
PROSE = ("secret", "token")
NUMBERED = ("account", "acct", "iban", "passport", "ssn")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]+")
_URL = re.compile(r"[^\s<>\"']*[^\s<>\"'.,;:!?)]")
_SECRET = re.compile(r"[\"']?\s{0,3}[=:]{1,2}\s{0,3}(?:\"([^\"\n]+)\"|'([^'\n]+)'|[\"']?([^\s\"']\S*(?<![.,;:)\]}\"'])))")
_NAMED = r"(?i:[ _]?(?:number|no|nr|id)\b\.?)?[\"']?(?:\s{0,3}[=:#]\s{0,3}|\s{1,3})[\"']?"
_IBAN = re.compile(_NAMED + r"([A-Z]{2}[0-9]{2}(?:[ -]?[A-Z0-9]){11,30})")
_NUMBER = re.compile(_NAMED + r"([A-Za-z]{0,3}[0-9]+(?:[ -][0-9]{2,})*)(?![A-Za-z0-9])")
_VALUE = re.compile(r"(?:[ _](?:no|number|id))?\"?'?\s{0,3}[=:]\s{0,3}[\"']?([A-Za-z0-9+/_.-]{6,})")


@cache
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for word in "0123456789":
        found.add_word(word, ("digit", 1))
    found.add_word("@", ("email", 1))
    found.add_word("+", ("phone", 1))
    for kind, words in (("url", SCHEMES), ("account", SECRETS + NUMBERED)):
        for word in words:
            for form in {word, word.upper(), word.capitalize()}:
                found.add_word(form, (kind, len(form)))
    found.make_automaton()
    return found


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _iban_end(text: str, start: int, end: int) -> int:
    """Where the longest IBAN with right check digits ends, or 0; words in capitals may follow it."""
    for stop in range(end, start + 14, -1):
        if text[stop - 1].isalnum() and not text[stop : stop + 1].isalnum():
            signs = text[start:stop].replace(" ", "").replace("-", "")
            if len(signs) >= 15 and int("".join(str(int(c, 36)) for c in signs[4:] + signs[:4])) % 97 == 1:
                return stop
    return 0


def _account(text: str, cue: str, at: int) -> tuple[int, int] | None:
    """The span of the value that a cue introduces; ``at`` is where the cue ends."""
    if cue.lower() in SECRETS:
        item = _SECRET.match(text, at)
        if not item:
            return None
        start, end = item.span(item.lastindex)
        prose = cue.lower() in PROSE and item.lastindex == 3 and "=" not in text[at:start] and text[start:end].isalpha()
        return None if prose else (start, end)
    if (item := _IBAN.match(text, at)) and (end := _iban_end(text, *item.span(1))):
        return item.start(1), end
    if (item := _NUMBER.match(text, at)) and sum(c.isdigit() for c in item[1]) >= 6:
        return item.span(1)
    item = _VALUE.match(text, at)
    return item.span(1) if item and any(c.isdigit() for c in item[1]) else None


def find_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Start and end of each item in a text, by kind, in code points."""
    spans: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    free = dict.fromkeys(KINDS, 0)  # where the next item of a kind may begin
    for last, (kind, size) in _anchors().iter(text):
        at = last + 1 - size
        if kind == "digit":
            if at >= free["ip"]:
                if item := _IP.match(text, at):
                    parts = [part.lstrip("0") or "0" for part in item[0].split(".")]
                    if all(len(part) <= 3 and int(part) <= 255 for part in parts):
                        spans["ip"].append(item.span())
                else:
                    item = _DIGITS.match(text, at)
                free["ip"] = item.end()
            if at >= free["card"] and (item := _CARD.match(text, at)):
                free["card"] = item.end()
                digits = item[0].replace(" ", "").replace("-", "")
                if 13 <= len(digits) <= 19 and _luhn(digits):
                    spans["card"].append(item.span())
        elif at < free[kind]:
            continue
        elif kind == "email":
            start = at
            while start > free["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (item := _DOMAIN.match(text, at + 1)):
                free["email"] = item.end()
                spans["email"].append((start, item.end()))
        elif kind == "phone":
            if item := _PHONE.match(text, at):
                free["phone"] = item.end()
                if 9 <= sum(c.isdigit() for c in item[0]) <= 15:
                    spans["phone"].append(item.span())
        elif kind == "url":
            if item := _URL.match(text, last + 1):
                free["url"] = item.end()
                spans["url"].append((at, item.end()))
        elif span := _account(text, text[at : last + 1], last + 1):
            free["account"] = span[1]
            spans["account"].append(span)
    return spans


def mask_text(text: str) -> str:
    """The text with each item replaced by its kind in brackets; overlapping items become one."""
    items = sorted((a, -b, kind) for kind, spans in find_spans(text).items() for a, b in spans)
    parts, done = [], 0
    for a, b, kind in items:
        if a >= done:
            parts += [text[done:a], f"[{kind.upper()}]"]
        done = max(done, -b)
    return "".join(parts) + text[done:] if items else text


def find_personal_data(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per document with ``items``, its spans by kind and then start (end exclusive)."""

    def work(texts: pa.Array) -> list[pa.Array]:
        found = [
            [{"kind": kind, "start": a, "end": b} for kind, spans in find_spans(t).items() for a, b in spans]
            for t in texts.to_pylist()
        ]
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        return [pa.array(found, pa.list_(kind))]

    return map_texts(docs, "items array<struct<kind: string, start: int, end: int>>", work, keep, text)


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """All rows and columns, with personal data in the text masked; a null text stays null."""
    others = [c for c in docs.columns if c != text]
    work = lambda texts: [pa.array(map(mask_text, texts.to_pylist()), pa.string())]
    marked = docs.withColumn("__null", F.col(text).isNull())
    masked = map_texts(marked, "__masked string", work, (*others, "__null"), text)
    result = F.when(~F.col("__null"), F.col("__masked")).alias(text)
    return masked.select(*(result if c == text else F.col(f"`{c}`") for c in docs.columns))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the number of items of each basic kind, a digest of those, and all spans."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    named = lambda items: F.array_join(F.transform(items, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")
    basic = F.filter("items", lambda x: x.kind.isin(*KINDS[:4]))
    of_kind = lambda kind: F.filter("items", lambda x: x.kind == kind)
    return found.select(
        "doc_id",
        *(F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in KINDS[:4]),
        F.sha2(named(basic), 256).alias("base_sha256"),
        named(F.col("items")).alias("spans"),
    )
