"""Find and mask personal data in texts by expanding anchors.

One Aho-Corasick pass over a text finds the places worth a look: at-signs, URL schemes
and words that announce an identifier.  Small parsers then expand each place to the
boundaries of an e-mail address, a URL with login data or an account number, and check
it.  Numbers that need no cue (IP addresses, payment cards, phones) have parsers of
their own.  A text is always read whole, in time proportional to its length.
"""

from __future__ import annotations

import re
import string
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from macrolens.session import read_table

KINDS = ("email", "ip", "card", "phone", "url", "account")
#: Words that announce an account number or a bank account, and those before a credential.
CUES = {"account": ("account", "acct", "iban", "passport", "ssn"), "credential": ("token", "api_key", "apikey", "password", "secret")}

LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(r"://[^\s/?#@:\"'<>]++:[^\s/?#@\"'<>]++@[A-Za-z0-9.-]+(?::[0-9]{1,5})?(?:/[^\s\"'<>]*)?")
#: After a cue: up to a few signs or a short linking word, then the identifier, of which as much is read as an IBAN can have.
IDENTIFIER = re.compile(r"(?i:(?:[ _]?(?:number|no\.?|id))?)[ \t]{0,4}[:=#]?[ \t]{0,4}[\"']?([A-Za-z0-9](?:[ -]?[A-Za-z0-9]){5,33})")
RUN = re.compile(r"[A-Za-z0-9]++(?:-[A-Za-z0-9]++)*+")
#: A number written in groups: as many as follow, each of at most six digits.
GROUPED = re.compile(r"[0-9]{1,6}+(?:[ -][0-9]{1,6}+)++(?![A-Za-z0-9])")
#: What is assigned to a credential, without the signs that end a clause.
ASSIGNED = re.compile(r"[ \t]{0,4}[:=][ \t]{0,4}[\"']?([^\s\"'<>]{5,}[^\s\"'<>.,;:!?)\]}])")
DIGIT = re.compile(r"[0-9]")


@lru_cache(maxsize=1)
def _anchors():
    import ahocorasick

    found = ahocorasick.Automaton()
    for word, kind in [("@", "email"), ("://", "url"), 
                       *((form, kind) for kind, cues in CUES.items() for cue in cues for form in (cue, cue.upper(), cue.capitalize()))]:
        found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    """Whether the check digit of a payment card number is right."""
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _iban(code: str) -> bool:
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


class Runs:
    """The unbroken identifiers of a text, asked for from left to right; each is read once, however many cues lie in it."""

    def __init__(self, text: str):
        self.text = text
        self.start = self.end = self.digits = 0

    def at(self, start: int) -> tuple[int, int]:
        """Where the identifier ends that holds ``start``, and its digits from there on."""
        if start < self.end:
            self.digits -= len(DIGIT.findall(self.text, self.start, start))
        else:
            self.end = RUN.match(self.text, start).end()
            self.digits = len(DIGIT.findall(self.text, start, self.end))
        self.start = start
        return self.end, self.digits


def _account(text: str, end: int, runs: Runs) -> tuple[int, int] | None:
    """The identifier behind a cue that ends at ``end``: no word, but groups of digits, mostly digits, hex or a valid IBAN."""
    if not (m := IDENTIFIER.match(text, end)):
        return None
    a, b = m.span(1)
    code = re.sub(r"[ -]", "", text[a:b])
    if re.match(r"[A-Za-z]{2}[0-9]{2}", code):
        for n in range(min(34, len(code)), 14, -1):
            if _iban(code[:n]):
                seen = 0
                for k in range(a, b):
                    seen += text[k] not in " -"
                    if seen == n:
                        if k + 1 == len(text) or not text[k + 1].isalnum():
                            return a, k + 1
                        break
    if (m := GROUPED.match(text, a)) and len(DIGIT.findall(m[0])) >= 6:
        return m.span()
    stop, digits = runs.at(a)
    return (a, stop) if digits >= max(4, (stop - a) // 4) else None


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """All (kind, start, end) spans of ``text``, in code points, by kind and start."""
    if not text:
        return []
    spans: list[tuple[str, int, int]] = []
    email_end = url_end = account_end = words_end = 0
    runs = Runs(text)
    for last, (kind, size) in _anchors().iter(text):
        start = last + 1 - size
        if kind == "email":
            a = start
            while a > email_end and text[a - 1] in LOCAL:
                a -= 1
            if a < start and (m := DOMAIN.match(text, last + 1)):
                spans.append(("email", a, m.end()))
                email_end = m.end()
        elif kind == "url":
            if start >= url_end and (m := LOGIN.match(text, start)):
                while start > url_end and text[start - 1].isascii() and text[start - 1].isalpha():
                    start -= 1
                spans.append(("url", start, m.end()))
                url_end = m.end()
        elif start >= account_end and not (start and text[start - 1].isalnum()):
            found = None
            if kind == "credential" and start >= words_end and (m := ASSIGNED.match(text, last + 1)):
                if DIGIT.search(m[1]):
                    found = m.span(1)
                else:
                    words_end = m.end()  # nor has any shorter part of it a digit
            if found := found or _account(text, last + 1, runs):
                spans.append(("account", *found))
                account_end = found[1]
    for m in IP.finditer(text):
        if all(len(p := part.lstrip("0")) < 4 and int(p or 0) < 256 for part in m[0].split(".")):
            spans.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn(digits):
                spans.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
            spans.append(("phone", *m.span()))
    return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))


def masked(text: str | None) -> str | None:
    """``text`` with each span, or run of overlapping spans, replaced by its kind in angle brackets."""
    out, end = [], 0
    for kind, a, b in sorted(find_spans(text), key=lambda s: (s[1], -s[2])):
        if a >= end:
            out += [text[end:a], f"<{kind.upper()}>"]
        end = max(end, b)
    return "".join([*out, text[end:]]) if out else text


def _by_text(function, of_type):
    """An Arrow function that applies ``function`` to each text."""
    kind = pa.string() if isinstance(of_type, T.StringType) else None

    @F.arrow_udf(of_type)
    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([function(t.as_py()) for t in texts], kind)
    return apply


def personal_spans(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with ``spans``, an array of (kind, start, end) structs; empty for a null or empty text.

    Other columns stay, but one named spans is replaced; repeated rows stay, and an empty table gives none.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    @F.arrow_udf("array<struct<kind:string,start:bigint,end:bigint>>")
    def spans(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in find_spans(t.as_py())] for t in texts], kind)
    return documents.withColumn("spans", spans(F.col(text)))


def mask_personal(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with personal data in the text column replaced by placeholders; null stays null."""
    return documents.withColumn(text, _by_text(masked, T.StringType())(F.col(text)))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, checksum and places of personal data in every document."""
    found = personal_spans(read_table(spark, sf_dir, "documents").select("doc_id", "text")).drop("text")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(*KINDS[:4]))
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    counts = [of_kind(kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts[:4], F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"), *counts[4:])
