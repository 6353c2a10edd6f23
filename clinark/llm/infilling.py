"""Fill-in-the-middle examples: cut a text in three and tell its middle last, so that a model learns to fill gaps.

One match of a repeated group covers a whole text.  The match keeps the end of
every repetition, which gives the number of units and both places to cut.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

#: A text is cut between units only: words of the letters A-Z, and single other characters.
UNITS = regex.compile(r"([A-Za-z]++|[^A-Za-z])*+")
#: Characters that one match covers at most: it keeps all of a text's units in memory, and longer texts take several.
LONGEST = 1_000_000
#: Marks before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = f"{PREFIX}|{SUFFIX}|{MIDDLE}"
ADDED = ("n_units", "form", "prefix_chars", "middle_chars", "output")


def _ends(text: str) -> list[int]:
    """Where each unit of a text ends, after a 0."""
    ends, size = [0], LONGEST
    while ends[-1] < len(text):
        found = UNITS.fullmatch(text, ends[-1], ends[-1] + size).ends(1)
        if ends[-1] + size < len(text):
            found.pop()  # this unit may go on
        size = LONGEST if found else 2 * size
        ends += found
    return ends


@F.arrow_udf(StructType([StructField(name, LongType()) for name in ("n_units", "prefix_end", "middle_end")]))
def _cuts(text: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    """The number of units of each text and the characters before two cuts, each drawn among all places."""
    rows = []
    for t, a, b in zip(text, first, second):
        ends = _ends(t.as_py())
        places = sorted((x.as_py() or 0) % len(ends) for x in (a, b))
        rows.append((len(ends) - 1, *(ends[p] for p in places)))
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 3,
                                      ["n_units", "prefix_end", "middle_end"])


def fill_in_middle(documents: DataFrame, keep: list[str], doc_id: str = "doc_id", text: str = "text", seed: int = 1,
                   percent: int = 90, suffix_first: int = 20) -> DataFrame:
    """Rearrange ``percent`` of all texts, ``suffix_first`` percent of these with the suffix before the prefix.

    Returns the ``keep`` columns and: n_units; form (``psm``, ``spm``, or
    ``plain`` where the text stays as it is); prefix_chars and middle_chars
    (NULL if plain); output, the new text.  What happens to a document depends
    on ``seed``, its id and its text only.  A NULL text counts as empty; empty
    texts, texts that hold a mark already and documents without an id stay
    plain.  A kept column whose name is also added gives way to it.
    """
    body, key, cut = (uuid.uuid4().hex for _ in range(3))
    number = lambda k: F.conv(F.substring(key, 8 * k + 1, 8), 16, 10).cast("long")
    kept = [c for c in keep if c.lower() not in ADDED]
    held = documents.select(*[documents[f"`{c}`"] for c in kept],
                            F.coalesce(documents[f"`{text}`"].cast("string"), F.lit("")).alias(body),
                            F.sha2(F.concat(F.lit(f"{seed}:"), documents[f"`{doc_id}`"].cast("string")).cast("binary"), 256).alias(key))
    changed = (F.col(body) != "") & ~F.col(body).rlike(MARKS) & (number(2) % 100 < percent)
    form = F.when(~F.coalesce(changed, F.lit(False)), "plain").when(number(3) % 100 < suffix_first, "spm").otherwise("psm")
    found = held.withColumn(cut, _cuts(body, number(0), number(1))).withColumn("form", form)
    a, b = F.col(cut)["prefix_end"], F.col(cut)["middle_end"]
    part = lambda start, end: F.substring(F.col(body), (start + 1).cast("int"), (end - start).cast("int"))
    prefix, middle, suffix = part(F.lit(0), a), part(a, b), part(b, F.length(body))
    output = (F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
              .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
              .otherwise(F.col(body)))
    cut_up = F.col("form") != "plain"
    return found.select(*[F.col(f"`{c}`") for c in kept], F.col(cut)["n_units"].alias("n_units"), "form",
                        F.when(cut_up, a).alias("prefix_chars"), F.when(cut_up, b - a).alias("middle_chars"), output.alias("output"))


def restored(output: str = "output", form: str = "form") -> Column:
    """The text that ``fill_in_middle`` was given."""
    parts = F.split(F.col(output), MARKS, -1)
    order = lambda *places: F.concat(*[parts[p] for p in places])
    return (F.when(F.col(form) == "psm", order(1, 3, 2)).when(F.col(form) == "spm", order(2, 3, 1)).otherwise(F.col(output)))
