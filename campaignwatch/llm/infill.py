"""Fill-in-the-middle examples: the middle of a text is moved to its end, so that a model learns to infill.

Two cuts between tokens part a text into prefix, middle and suffix.  A marker
is put before each part, and neighbouring parts then change places by rotation:
both are reversed, and after that the two together.  The inverse rotations bring
a text back exactly, from the example and its form alone.

Forms: ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) and
``plain``, the text as it is.  Cuts and form follow from a hash of the seed and
the doc_id, so reruns agree.

Defined results: null text counts as empty; texts that are empty or hold a
marker stay plain; a null doc_id is a name of its own; rows with equal doc_id
and text get equal examples; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = MARKERS = b"<P>", b"<S>", b"<M>"
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20

EXAMPLE = "tokens long, form string, prefix_chars long, middle_chars long, example binary"


def rotate(data: bytearray, start: int, cut: int, end: int) -> None:
    """Exchanges the neighbouring blocks [start, cut) and [cut, end) by three reversals."""
    for a, b in ((start, cut), (cut, end), (start, end)):
        data[a:b] = data[a:b][::-1]


def token_starts(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where tokens (runs of ASCII letters, and every other character) begin, and which bytes begin a character."""
    each = np.frombuffer(text, np.uint8)
    characters = (each & 0xC0) != 0x80
    letters = ((each | 0x20) >= ord("a")) & ((each | 0x20) <= ord("z"))
    inner = np.zeros(len(each), bool)
    inner[1:] = letters[1:] & letters[:-1]
    return np.flatnonzero(characters & ~inner), characters


def infill(text: bytes, first: int, second: int, form: str) -> bytes:
    """The example made of ``text`` with its middle at bytes [first, second)."""
    data = bytearray(text)
    for cut, marker in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):
        data[cut:cut] = marker
    middle, suffix = first + len(PREFIX), second + len(PREFIX) + len(MIDDLE)
    rotate(data, middle, suffix, len(data))
    if form == "spm":
        rotate(data, 0, middle, middle + len(data) - suffix)
    return bytes(data)


def restore(example: bytes, form: str) -> bytes:
    """The text that ``example`` was made of."""
    if form == "plain":
        return example
    data = bytearray(example)
    prefix, suffix, middle = map(data.find, MARKERS)
    if form == "spm":
        rotate(data, suffix, prefix, middle)
        suffix = middle - prefix
    rotate(data, suffix, middle, len(data))
    for marker in (suffix + len(data) - middle, suffix, 0):
        del data[marker:marker + len(MIDDLE)]
    return bytes(data)


def example_of(text: bytes, name: str, plain_percent: int, suffix_first_percent: int) -> tuple:
    """The fields of ``EXAMPLE`` for one text, chosen by the hash of ``name``."""
    starts, characters = token_starts(text)
    n, digest = len(starts), hashlib.sha256(name.encode()).hexdigest()
    numbers = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in MARKERS) or numbers[2] % 100 >= 100 - plain_percent:
        return n, "plain", None, None, text
    form = "spm" if numbers[3] % 100 < suffix_first_percent else "psm"
    first, second = (int(starts[k]) if k < n else len(text) for k in sorted(x % (n + 1) for x in numbers[:2]))
    sizes = int(characters[:first].sum()), int(characters[first:second].sum())
    return n, form, *sizes, infill(text, first, second, form)


def infill_example(text: Column | str = "text", doc_id: Column | str = "doc_id", seed: int = 1, plain_percent: int = PLAIN_PERCENT,
                   suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> Column:
    """struct<tokens, form, prefix_chars, middle_chars, example>; the sizes are null where the form is plain."""
    text, doc_id = (F.col(c) if isinstance(c, str) else c for c in (text, doc_id))

    def examples(texts: pd.Series, names: pd.Series) -> pd.DataFrame:
        rows = [example_of(bytes(t), name, plain_percent, suffix_first_percent) for t, name in zip(texts, names)]
        return pd.DataFrame(rows, columns=["tokens", "form", "prefix_chars", "middle_chars", "example"], dtype=object)

    name = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    return F.pandas_udf(examples, EXAMPLE)(F.coalesce(text, F.lit("")).cast("binary"), name)


def restored_text(example: Column, form: Column) -> Column:
    """The texts that examples were made of, as bytes."""
    def texts(examples: pd.Series, forms: pd.Series) -> pd.Series:
        return pd.Series([restore(bytes(e), f) for e, f in zip(examples, forms)], dtype=object)

    return F.pandas_udf(texts, "binary")(example, form)


def infill_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents with ``text`` turned into examples; all other columns stay."""
    return docs.withColumn("text", infill_example(**options)["example"].cast("string"))
