"""Personal data by bootstrapped contextual extraction.

Fixed rules find e-mail addresses, IP addresses, payment cards and phone
numbers of standard form.  They are the first seeds.  The one or two words
before or after a seed are patterns, and every identifier-like string beside
the same words is an instance of them.  A pattern is reliable if enough of its
instances are seeds.  In the next round the instances of reliable patterns are
seeds too, so that contexts in which no rule finds anything can be learned.
A pattern never confirms its own instances, nor those of patterns with the
same nearest word, which see the same places in the text.  Reliable patterns add
the identifiers that no rule knows, such as numbers without a country code or
spelled-out addresses.

Defined results: null text counts as empty; repeated rows are scanned apart
but count once in the graph; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignwatch.llm.common import checkpointed

KINDS = ("email", "ip", "card", "phone")
MIN_SEEDS = 5
MIN_SCORE = 0.8
ROUNDS = 3
CONTEXT_CHARS = 80

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]\.[0-9]")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9]")
# Identifier-like strings that the rules above may miss.
SPELLED = re.compile(r"(?<!\w)[\w.+-]{1,64} ?[\[(]at[\])] ?[\w-]{1,63}(?: ?(?:\.|[\[(]dot[\])]) ?[\w-]{1,63}){0,4}", re.I)
NUMBER = re.compile(r"(?<![\w+])\(?[0-9](?:[ ().-]{0,2}[0-9]){6,18}(?!\w)")
SPAN = "struct<kind:int,start:int,end:int,base:boolean,contexts:array<string>,value:string>"


def luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of local part, @ and dotted domain, found from each @ outwards."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (m := DOMAIN.match(text, at)):
            yield start, m.end()
            done = m.end()
        at = text.find("@", max(at + 1, done))


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of everything the fixed rules find, in code points."""
    found = [(0, a, b) for a, b in emails(text)]
    if DIGITS.search(text):
        if DOTTED.search(text):
            found += [(1, *m.span()) for m in IP.finditer(text) if all(int(x[-4:]) <= 255 and len(x.lstrip("0")) <= 3 for x in m.group().split("."))]
        for m in CARD.finditer(text):
            if m.end() - m.start() >= 13:
                digits = m.group().replace(" ", "").replace("-", "")
                if 13 <= len(digits) <= 19 and luhn(digits):
                    found.append((2, *m.span()))
        if "+" in text:
            found += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m.group()) <= 15]
    return found


def likely_spans(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Identifier-like strings apart from the known spans, with the kind they would be."""
    found = [(0, *m.span()) for m in SPELLED.finditer(text)] if "at)" in text.lower() or "at]" in text.lower() else []
    if DIGITS.search(text):
        for m in NUMBER.finditer(text):
            found.append((2 if sum(c.isdigit() for c in m.group()) >= 12 else 3, *m.span()))
    taken = sorted((a, b) for _, a, b in known)
    out, i = [], 0
    for kind, a, b in sorted(found, key=lambda x: x[1]):
        while i < len(taken) and taken[i][1] <= a:
            i += 1
        if i == len(taken) or taken[i][0] >= b:
            out.append((kind, a, b))
    return out


def contexts(text: str, start: int, end: int) -> list[str]:
    """The one and two words before and after a span, lower-cased and without punctuation; ``_`` stands for the span."""
    def words(part: str) -> list[str]:
        return [w for x in part.split() if (w := x.strip(".,:;!?()[]\"'").lower())]

    before, after = words(text[max(0, start - CONTEXT_CHARS):start])[-2:], words(text[end:end + CONTEXT_CHARS])[:2]
    found = [[*before[-n:], "_"] for n in (1, 2) if len(before) >= n] + [["_", *after[:n]] for n in (1, 2) if len(after) >= n]
    return [" ".join(ws) for ws in found if not any(DIGITS.search(w) for w in ws)]


def find_spans(texts: pd.Series) -> pd.Series:
    def spans(text: str | None) -> list[dict]:
        text = text or ""
        base = base_spans(text)
        found = [(*s, True) for s in base] + [(*s, False) for s in likely_spans(text, base)]
        return [{"kind": k, "start": a, "end": b, "base": fixed, "contexts": contexts(text, a, b), "value": text[a:b]} for k, a, b, fixed in found]

    return texts.map(spans, na_action=None)


def reliable_patterns(found: DataFrame, rounds: int = ROUNDS, min_seeds: int = MIN_SEEDS, min_score: float = MIN_SCORE) -> DataFrame:
    """(kind, context) of the patterns whose instances are mostly identifiers.  found: kind, contexts, value, base."""
    edges = found.select("kind", F.explode("contexts").alias("context"), F.xxhash64("value").alias("value"), "base")
    edges = edges.groupBy("kind", "context", "value").agg(F.max("base").alias("base"))
    # Patterns with the same nearest word on the same side are one family.
    edges = checkpointed(edges.withColumn("family", F.xxhash64(F.regexp_extract("context", r"\S+ _$|^_ \S+", 0))))
    seeds, known = edges.withColumn("seed", F.col("base")), 0
    for left in range(rounds, 0, -1):
        patterns = seeds.groupBy("kind", "context").agg(F.count_if("seed").alias("seeds"), F.count(F.lit(1)).alias("instances"))
        patterns = patterns.where((F.col("seeds") >= min_seeds) & (F.col("seeds") >= min_score * F.col("instances")))
        patterns = checkpointed(patterns.select("kind", "context"))
        # Seeds are never lost, so an equal number means the same patterns.
        before, known = known, patterns.count()
        if left == 1 or known == before:
            break
        # With two families, an instance is confirmed for all patterns; with one, for those outside it.
        confirmed = edges.join(patterns, ["kind", "context"]).groupBy("kind", "value").agg(F.min("family").alias("low"), F.max("family").alias("high"))
        other = (F.col("low") != F.col("high")) | (F.col("low") != F.col("family"))
        seeds = edges.join(confirmed, ["kind", "value"], "left").withColumn("seed", F.col("base") | F.coalesce(other, F.lit(False)))
    return patterns


def personal_data(docs: DataFrame, **options) -> DataFrame:
    """Per document: doc_id and spans, an array of (kind, start, end, base) sorted by kind and start."""
    find = F.pandas_udf(find_spans, f"array<{SPAN}>")
    rows = checkpointed(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", find("text").alias("found")))
    spans = rows.select("row", F.explode("found").alias("s")).select("row", "s.*")
    patterns = reliable_patterns(spans, **options)
    added = spans.where("NOT base").withColumn("context", F.explode("contexts")).join(patterns, ["kind", "context"])
    added = added.groupBy("row").agg(F.collect_set(F.struct("kind", "start", "end", "base")).alias("added"))
    base = F.transform(F.filter("found", lambda s: s["base"]), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["base"].alias("base")))
    both = F.array_sort(F.when(F.col("added").isNull(), base).otherwise(F.concat(base, "added")))
    return rows.join(added, "row", "left").select("doc_id", both.alias("spans"))


def spans_text(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
