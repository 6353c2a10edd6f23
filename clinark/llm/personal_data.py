"""Personal data in texts: fixed formats, and identifiers found by bootstrapped context patterns.

E-mail addresses, IP addresses, payment cards and phone numbers of well-known
form are the seeds.  The words around them induce lexical patterns (what
stands before and after an identifier).  Patterns and the identifiers they
surround form a graph; its scores are passed back and forth a few times: a
pattern is as good as what it surrounds, an identifier as good as its
patterns.  Good patterns then mark identifiers of unknown form.
"""

from __future__ import annotations

import re
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinark.llm.scan import scan_text
from clinark.sources.parquet import stored

KINDS = ("email", "ip", "card", "phone")
#: Chance from which a pattern marks identifiers, distinct seeds it needs, and rounds of scoring.
CONFIDENT = 0.8
SEEDS = 5
ROUNDS = 3
#: Weight of the doubt that a pattern starts with, in identifiers.
DOUBT = 1.0

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
#: Words that hold a digit, or a mark between letters other than those of ordinary compounds.
_TOKEN = re.compile(r"""(?<!\S)(?:[^\s0-9]{0,64}+[0-9]|["'(\[{<]*+[^\W\d_](?:[^\W\d_]|['’-])*+(?:[^\w\s'’-]|_)++[^\W\d_])\S*+""")
#: Groups of digits with spaces, brackets and marks between them, and how many digits an identifier has at most.
_GROUPS = re.compile(r"(?<![\w.+-])\+?(?:\([0-9]++\)|[0-9]++)(?:[ \xa0./-]{0,3}(?:\([0-9]++\)|[0-9]++))++")
MOST_DIGITS = 19
_EDGES = "\"'()[]{}<>,;:.!?="
_BEFORE = re.compile(r"(\S{1,40})\s+(\S{1,40})\s*$|(\S{1,40})\s*$")
_AFTER = re.compile(r"\s*(\S{1,40})")


def _luhn(digits: str) -> bool:
    doubled = "0246813579"
    return sum(int(doubled[int(d)] if k % 2 else d) for k, d in enumerate(reversed(digits))) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, place in KINDS, end) of well-formed personal data, in order."""
    out, low = [], 0
    at = text.find("@")
    while at >= 0:
        # The longest name before the @ that doesn't reach into the match before it.
        name = at
        while name > low and text[name - 1] in _LOCAL:
            name -= 1
        if name < at and (m := _DOMAIN.match(text, at)):
            out.append((name, 0, m.end()))
            low = m.end()
        else:
            low = at + 1
        at = text.find("@", low)
    if not _DIGIT.search(text):
        return out
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split(".")):
            out.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _luhn(digits):
                out.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 9 <= sum("0" <= c <= "9" for c in m[0]) <= 15:
            out.append((m.start(), 3, m.end()))
    return sorted(out)


def _contexts(text: str, start: int, end: int) -> list[str]:
    """Patterns of an identifier: two words before it, and the word on each side."""
    before = _BEFORE.search(text[max(0, start - 90):start])
    after = _AFTER.match(text[end:end + 90])
    two = [w.lower() for w in (before.groups() if before else ()) if w]
    found = []
    if len(two) == 2:
        found.append(f"{two[0]} {two[1]} _")
    if two and after:
        found.append(f"{two[-1]} _ {after[1].lower()}")
    return found


def _identifiers(text: str, base: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Whole runs of digit groups, and other words of unusual form without the marks around them, outside the given spans."""
    out, k = [], 0
    runs = []
    for m in _GROUPS.finditer(text) if _DIGIT.search(text) else ():
        while k < len(base) and base[k][2] <= m.start():
            k += 1
        after = text[m.end():m.end() + 1]
        alone = not (after.isalnum() or after in ("_", "@"))
        if alone and 5 <= sum("0" <= c <= "9" for c in m[0]) <= MOST_DIGITS and not (k < len(base) and base[k][0] < m.end()):
            runs.append((m.start(), 0, m.end()))
    out += [(start, end) for start, _, end in runs]
    base, k = sorted([*base, *runs]), 0
    for m in _TOKEN.finditer(text):
        word = m[0]
        start = m.start() + len(word) - len(word.lstrip(_EDGES))
        end = max(start, m.end() - len(word) + len(word.rstrip(_EDGES)))
        while k < len(base) and base[k][2] <= start:
            k += 1
        if end - start >= 5 and not (k < len(base) and base[k][0] < end):
            out.append((start, end))
    return out


def _evidence(column: pa.Array) -> list[pa.Array]:
    kind = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()),
                      ("value", pa.string()), ("pattern", pa.string())])
    rows = []
    for value in column:
        text, found = value.as_py() or "", []
        base = base_spans(text)
        for start, k, end in base:
            found += [(start, end, KINDS[k], text[start:end], p) for p in _contexts(text, start, end)]
        for start, end in _identifiers(text, base):
            found += [(start, end, None, text[start:end][:200], p) for p in _contexts(text, start, end)]
        rows.append([dict(zip(("start", "end", "kind", "value", "pattern"), f)) for f in found])
    return [pa.array(rows, pa.list_(kind))]


def _spans(column: pa.Array) -> list[pa.Array]:
    kind = pa.struct([("start", pa.int64()), ("place", pa.int32()), ("end", pa.int64())])
    return [pa.array([[dict(zip(("start", "place", "end"), s)) for s in base_spans(v.as_py() or "")] for v in column],
                     pa.list_(kind))]


def learn_patterns(evidence: DataFrame) -> DataFrame:
    """Confident patterns and the kind of data each marks.

    ``evidence`` has a row for each identifier in a text and pattern around
    it: value, pattern, and kind (NULL for identifiers of unknown form).  A
    pattern seen around as many seeds of several kinds marks the first by name.
    """
    links = evidence.groupBy("pattern", "value").agg(F.max("kind").alias("kind"))
    seeded = links.groupBy("pattern").agg(F.count("kind").alias("seeds"), F.mode("kind", deterministic=True).alias("marks")).where(F.col("seeds") >= SEEDS)
    links = stored(links.join(seeded, "pattern"), "personal-data")
    scores = links.select("value", F.col("kind").isNotNull().cast("double").alias("belief")).distinct()
    patterns = None
    for _ in range(ROUNDS):
        patterns = (links.join(scores, "value").groupBy("pattern", "marks")
                    .agg((F.sum("belief") / (F.count("*") + DOUBT)).alias("confidence")))
        scores = (links.join(patterns.select("pattern", "confidence"), "pattern").groupBy("value")
                  .agg(F.when(F.max(F.col("kind").isNotNull()), 1.0).otherwise(F.avg("confidence")).alias("belief")))
    return patterns.where(F.col("confidence") >= CONFIDENT).select("pattern", "marks", "confidence")


def find_personal_data(documents: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The ``keep`` columns with base and spans: personal data in each whole text.

    base lists well-formed addresses, cards and numbers; spans adds
    identifiers that confident patterns mark.  Each span has start and end in
    code points (end exclusive) and its kind.  NULL and empty texts have none.
    """
    key = f"text_{uuid.uuid4().hex}"  # unlike any column that documents have
    # Two hashes tell billions of texts apart.
    documents = documents.withColumn(key, F.struct(*[F.xxhash64(F.lit(k), F.col(f"`{text}`")).alias(f"h{k}") for k in (1, 2)]))
    rows = scan_text(documents, text, [key],
                     "found array<struct<start:long,end:long,kind:string,value:string,pattern:string>>", _evidence)
    evidence = stored(rows.select(key, F.explode("found").alias("f")).select(key, "f.*"), "personal-data")
    patterns = learn_patterns(evidence)
    place = F.element_at(F.create_map(*[F.lit(x) for k, name in enumerate(KINDS) for x in (name, k)]), F.col("marks"))
    more = stored(evidence.where("kind is null").join(patterns, "pattern").groupBy(key, "start", "end")
                  .agg(F.max_by("marks", F.struct("confidence", "marks")).alias("marks"))
                  .groupBy(key).agg(F.collect_set(F.struct("start", place.alias("place"), "end")).alias("more")),
                  "personal-data")
    names = F.array(*[F.lit(k) for k in KINDS])
    named = lambda c: F.transform(c, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                                        F.get(names, s["place"]).alias("kind")))
    kept = [c for c in keep if c.lower() not in ("base", "spans")]
    marked = scan_text(documents, text, [*kept, key],
                       "base array<struct<start:long,place:int,end:long>>", _spans)
    every = F.array_sort(F.concat("base", F.coalesce("more", F.expr("cast(array() as array<struct<start:bigint,place:int,end:bigint>>)"))))
    return marked.join(more, key, "left").select(
        *[F.col(f"`{c}`") for c in kept], named("base").alias("base"), named(every).alias("spans"))


def redacted(text: str = "text", spans: str = "spans"):
    """The text with every span replaced by its kind in brackets; of overlapping spans the first stands."""
    apart = F.aggregate(spans, F.expr("cast(array() as array<struct<start:bigint,end:bigint,kind:string>>)"),
                        lambda done, s: F.when((F.size(done) > 0) & (F.get(done, F.size(done) - 1)["end"] > s["start"]), done)
                        .otherwise(F.concat(done, F.array(s))))
    return F.when(F.size(spans) == 0, F.col(text)).otherwise(F.aggregate(F.reverse(apart), F.col(text), lambda t, s: F.concat(
        F.substring(t, F.lit(1), s["start"].cast("int")), F.lit("["), F.upper(s["kind"]), F.lit("]"),
        F.substring(t, (s["end"] + 1).cast("int"), F.length(t)))))
