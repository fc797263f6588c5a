"""Word statistics of texts, computed for each text as a whole."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SYMBOLS = b"#*$%&|<>"
FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """``FIELDS`` of one text; words are what stands between ASCII white space.  Null counts as empty."""
    if not text:
        return 0, 0, 0, 0, 0
    raw = text.encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line and not line.isspace()]
    chars = len(text) - (len(raw) - len(raw.translate(None, b" \t\n\x0b\x0c\r")))
    n, repeats = len(words), 0
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) < len(windows):
        seen, end = Counter(windows), 0
        for k, window in enumerate(windows):
            if seen[window] > 1:
                repeats += k + 3 - max(k, end)
                end = k + 3
    return n, chars, len(raw) - len(raw.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeats


def word_statistics(text: Column) -> Column:
    """A struct of ``FIELDS`` for each text."""
    kind = pa.struct([(f, pa.int64()) for f in FIELDS])

    @F.arrow_udf("struct<" + ",".join(f"{f}:bigint" for f in FIELDS) + ">")
    def counts(texts: pa.Array) -> pa.Array:
        rows = [text_counts(t.as_py()) for t in texts]
        columns = [pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * len(FIELDS)
        return pa.StructArray.from_arrays(columns, fields=list(kind))
    return counts(text)
