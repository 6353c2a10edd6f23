"""Secrets in texts: candidate strings, with false positives removed by a random forest.

The forest looks at a candidate's length, changes of character class, how much
of it is made of words that the corpus knows, the path (source) of its text and
the words next to it.  It is trained on labelled findings.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinark.sources.parquet import stored

#: Words that a password or key is named by.
NAMES = "(?:passw(?:or)?d|passphrase|passcode|pwd|secret|token|credentials?)"
#: What stands before a given value: such a word, or an assignment.  Looking at the first letter saves most of the search.
GIVEN = rf"""(?=[pstcPSTC=])(?:(?i:{NAMES})[\s:="']{{1,5}}|(?<![=!<>])=\s?["']?)"""
#: Given values, quoted or without the marks that end a sentence, and long strings anywhere.
CANDIDATE = (rf"""{GIVEN}(?![\s:="'])(?:(?<=["'])[^\s"']{{4,200}}+(?=["'])|[^\s"'`,;<>()]{{3,200}}[^\s"'`,;<>().:!?])"""
             r"|(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{16,}+={0,2}+")
#: Access keys of cloud and code hosts are secrets wherever they stand; plain words and numbers are not.
SECRET_FORMS = r"^(AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,})$"
#: Forty hexadecimal digits are a key where they are given, and the name of a version or file content in running text.
DIGEST_FORM = "^[0-9a-f]{40}$"
DIGEST_WORDS = ("commit", "revision", "checksum", "sha1", "hash", "digest", "version", "in", "of", "is")
#: What is named a password and mixes letters with digits is one.
PASSWORD_FORM = r"^(?=.*[A-Za-z])(?=.*[0-9]).{6,}$"
HARMLESS_FORMS = r"^([0-9-]+|[A-Z]?[a-z]+([-_/][A-Za-z]?[a-z]+)*|[A-Z]+)$"
#: Put around candidates; a control character that texts don't need.
MARK = "\x01"
#: How often the corpus has a word that counts as known.
KNOWN = 5
#: Labelled findings of each kind that the forest is trained on.
SAMPLE_ROWS = 5000
TREES, LEVELS, HASHED = 20, 6, 64
NUMBERS = ("length", "changes", "digits", "capitals", "known", "given")


def candidates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", path: str = "source") -> DataFrame:
    """A row for each candidate of the texts.

    Columns: doc_id, nth (its place among those of its text), path, value,
    given (1 if it follows an assignment or a word such as password), before
    and after (the words beside it).
    """
    # Candidates are marked in one pass, and stand at the odd places between the marks.
    marked = F.regexp_replace(F.replace(F.col(f"`{text}`"), F.lit(MARK), F.lit(" ")), CANDIDATE, f"{MARK}$0{MARK}")
    found = documents.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{path}`").cast("string").alias("path"),
                             F.split(marked, MARK, -1).alias("parts")).where(F.size("parts") > 1)
    part = lambda k: F.coalesce(F.get("parts", k), F.lit(""))
    context = lambda k: F.struct(F.concat(F.right(part(k - 2), F.lit(40)), F.right(part(k - 1), F.lit(40))).alias("left"),
                                 part(k).alias("match"), F.concat(F.left(part(k + 1), F.lit(40)), F.left(part(k + 2), F.lit(40))).alias("right"))
    each = F.transform(F.sequence(F.lit(1), F.size("parts") - 2, F.lit(2)), context)
    rows = found.select("doc_id", "path", F.posexplode(each).alias("nth", "c")).select("doc_id", "nth", "path", "c.*")
    given, word = F.regexp_extract("match", f"^{GIVEN}", 0), r"([\p{L}\p{N}_]+)"
    return rows.select("doc_id", "nth", "path", F.substring("match", F.length(given) + 1, F.length("match")).alias("value"),
                       (given != "").cast("double").alias("given"),
                       F.lower(F.regexp_extract(F.concat("left", given), word + r"[^\p{L}\p{N}_]*$", 1)).alias("before"),
                       F.lower(F.regexp_extract("right", word, 1)).alias("after"))


def _described(found: DataFrame, documents: DataFrame, text: str) -> DataFrame:
    """Candidates with the numbers that the forest looks at."""
    values = found.select("value").distinct()
    pieces = values.select("value", F.explode(F.expr(r"regexp_extract_all(lower(value), '[a-z]{3,}', 0)")).alias("word"))
    words = documents.select(F.explode(F.split(F.lower(F.col(f"`{text}`")), r"[^\p{L}]+")).alias("word"))
    known = words.groupBy("word").count().where(F.col("count") >= KNOWN).select("word")
    covered = pieces.join(known, "word").groupBy("value").agg(F.sum(F.length("word")).alias("covered"))
    count = lambda form: F.regexp_count("value", F.lit(form)) / F.length("value")
    return found.join(covered, "value", "left").withColumns({
        "length": F.length("value").cast("double"), "digits": count("[0-9]"), "capitals": count("[A-Z]"),
        "changes": count("(?<=[a-z])[^a-z]|(?<=[A-Z])[^A-Z]|(?<=[0-9])[^0-9]"),
        "known": F.coalesce("covered", F.lit(0)) / F.length("value"), "path": F.coalesce("path", F.lit(""))})


def known_findings(found: DataFrame) -> DataFrame:
    """Label the findings whose form settles what they are: label 1 for secrets, 0 for others."""
    value, named = F.col("value"), F.col("before").rlike(f"{NAMES}$")
    digest, given = value.rlike(DIGEST_FORM), F.col("given") == 1
    label = (F.when(value.rlike(SECRET_FORMS) | named & value.rlike(PASSWORD_FORM) | digest & given, 1.0)
             .when(digest | ~named & value.rlike(HARMLESS_FORMS), 0.0))
    return found.select("value", "before", label.alias("label")).where("label is not null").distinct()


def _in_prose(sample: DataFrame) -> DataFrame:
    """The given keys of a sample that look like digests once more, as they would stand in running text: no secrets there."""
    words = F.array(*map(F.lit, DIGEST_WORDS))
    return sample.where(F.col("value").rlike(DIGEST_FORM) & (F.col("label") == 1)).withColumns({
        "given": F.lit(0.0), "label": F.lit(0.0), "before": F.get(words, F.pmod("order", F.lit(len(DIGEST_WORDS))).cast("int"))})


def find_secrets(documents: DataFrame, findings: DataFrame | None = None, doc_id: str = "doc_id", text: str = "text",
                 path: str = "source") -> DataFrame:
    """Every candidate in the whole texts with score, the chance that it is a secret, and secret (0.5 or more).

    ``findings`` are labelled examples: value, before (the word before it) and
    label (1 secret, 0 not); without them, findings of known form are taken.
    Forms only label examples: the forest scores every candidate.
    Documents may repeat; a NULL or empty text has no candidates.
    Up to ``SAMPLE_ROWS`` of each label are learnt.  With one label only there
    is nothing to tell apart, and all candidates stay with score 1.
    """
    found = stored(candidates(documents, doc_id, text, path), "secrets")
    described = stored(_described(found, documents, text), "secrets")
    labels = (findings if findings is not None else known_findings(found)).select("value", "before", "label")
    examples = described.join(labels, ["value", "before"]).withColumn("order", F.xxhash64("value", "doc_id", "nth"))
    parts = [examples.where(F.col("label") == k).orderBy("order").limit(SAMPLE_ROWS) for k in (0, 1)]
    sample = parts[0].union(parts[1])
    sample = stored(sample if findings is not None else sample.union(_in_prose(sample).select(sample.columns)), "secrets")
    columns = [F.col("doc_id").alias(doc_id), "nth", "value"]
    if sample.select("label").distinct().count() < 2:
        return described.select(*columns, F.lit(1.0).alias("score"), F.lit(True).alias("secret"))
    model = Pipeline(stages=[
        FeatureHasher(inputCols=["path", "before", "after"], outputCol="words", numFeatures=HASHED),
        VectorAssembler(inputCols=[*NUMBERS, "words"], outputCol="features"),
        RandomForestClassifier(numTrees=TREES, maxDepth=LEVELS, seed=13)]).fit(sample)
    score = F.get(vector_to_array("probability"), F.lit(1))
    return model.transform(described).select(*columns, score.alias("score"), (score >= 0.5).alias("secret"))
