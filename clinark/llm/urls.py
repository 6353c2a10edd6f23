"""URL filtering: fixed host and path rules, and a tree of path templates for all other URLs.

Paths are turned into templates per host: segments with digits, and places
where a host has very many different segments, become wildcards.  URLs that the
rules decide are labelled examples, besides those that the caller gives.  Going down each host's tree, a branch
whose labels look like its parent's is merged with it; others get their own
share of blocked examples, smoothed by the parent's.  A branch without labelled
examples has the share of all examples.  Templates with a high share are rejected.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinark.sources.parquet import stored

#: (host with path, verdict): for the host and all its subdomains, where the URL's path starts with the rule's.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
#: Levels of the tree; what lies deeper belongs to its branch there.
DEPTH = 4
#: A place is a wildcard where it has this many different segments and each has few URLs on average.
VARIETY, FEW = 20, 5
#: Examples that a parent's share counts for, deviations from which a branch stands alone, and the share that is rejected.
PRIOR, DIFFERENT, REJECTED = 5.0, 2.0, 0.9


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://``: the host, A-Z in lower case, and the path; empty where there is none."""
    form = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda k: F.coalesce(F.regexp_extract(url, form, k), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def matched_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; NULL where none does."""
    rule = verdict = F.lit(None).cast("string")
    for name, told in sorted(rules, key=lambda r: len(r[0])):  # later ones override
        own, start = name.split("/", 1)
        fits = F.endswith(F.concat(F.lit("."), host), F.lit(f".{own}")) & F.startswith(path, F.lit(f"/{start}"))
        rule, verdict = F.when(fits, F.lit(name)).otherwise(rule), F.when(fits, F.lit(told)).otherwise(verdict)
    return rule, verdict


def _share(blocked: Column, labelled: Column, parent: Column, every: float) -> Column:
    """The share of blocked examples below a branch: its parent's unless it clearly differs, and that of ``every`` example if it has none."""
    spread = F.sqrt(labelled * parent * (1 - parent)) + 1e-9
    own = (blocked + PRIOR * parent) / (labelled + PRIOR)
    return F.when(labelled == 0, every).when(F.abs(blocked - labelled * parent) > DIFFERENT * spread, own).otherwise(parent)


def path_templates(urls: DataFrame) -> DataFrame:
    """The verdict on each host and path form.

    ``urls`` has a row for each different URL: host, form (segments of the path
    with digits as wildcards) and blocked (1 or 0 for labelled examples, else NULL).
    """
    forms = urls.groupBy("host", "form").agg(F.count("*").alias("n"), F.count("blocked").alias("labelled"),
                                             F.coalesce(F.sum("blocked"), F.lit(0)).alias("blocked"))
    forms = forms.withColumn("template", F.slice("form", 1, DEPTH))
    for level in range(1, DEPTH):
        above, here = F.concat_ws("/", F.slice("template", 1, level)), F.get("template", F.lit(level))
        placed = forms.withColumn("above", above)
        variety = placed.groupBy("host", "above").agg(F.sum("n").alias("urls"), F.approx_count_distinct(here).alias("kinds"))
        many = variety.where((F.col("kinds") >= VARIETY) & (F.col("urls") < FEW * F.col("kinds"))).select("host", "above", F.lit(True).alias("many"))
        wild = F.concat(F.slice("template", 1, level), F.array(F.lit("*")), F.slice("template", level + 2, DEPTH))
        forms = placed.join(many, ["host", "above"], "left").withColumn(
            "template", F.when(F.col("many") & here.isNotNull(), wild).otherwise(F.col("template"))).drop("above", "many")
    sums = [F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked")]
    forms = stored(forms, "urls")
    tree = stored(forms.groupBy("host", "template").agg(*sums), "urls")
    every = tree.agg(((F.coalesce(F.sum("blocked"), F.lit(0)) + PRIOR / 2) / (F.coalesce(F.sum("labelled"), F.lit(0)) + PRIOR)).alias("share")).first()[0]
    judged = tree.select("host", "template", F.lit(every).alias("share"))
    for level in range(DEPTH + 1):
        branch = F.slice("template", 1, level) if level else F.array().cast("array<string>")
        sizes = tree.groupBy("host", branch.alias("branch")).agg(*sums)
        judged = (judged.withColumn("branch", branch).join(sizes, ["host", "branch"])
                  .select("host", "template", _share(F.col("blocked"), F.col("labelled"), F.col("share"), every).alias("share")))
    return forms.select("host", "form", "template").join(judged, ["host", "template"]).select(
        "host", "form", "template", "share", F.when(F.col("share") >= REJECTED, "block").otherwise("allow").alias("told"))


def _form(path: str = "path") -> Column:
    """The segments of a path, those with digits as wildcards."""
    return F.split(F.regexp_replace(path, r"[^/.]*[0-9][^/.]*", "*"), "/")


def judge_urls(pages: DataFrame, page_id: str = "page_id", url: str = "url", rules=RULES,
               examples: DataFrame | None = None) -> DataFrame:
    """Allow or block every URL.

    ``examples`` are further labelled URLs: url and blocked (1 or 0).  One that
    is labelled both ways counts as blocked; rows without a label are left out.

    Returns the page's id, host, path, rule (the longest that fits, else
    NULL), verdict (the rule's, else its path template's) and template.  A
    NULL URL or one without ``://`` has an empty host and path.  Between rules
    of the same length that fit, the later one wins.
    """
    host, path = host_and_path(F.col(f"`{url}`"))
    rows = pages.select(F.col(f"`{page_id}`").alias(page_id), host.alias("host"), path.alias("path"))
    rule, verdict = matched_rule(F.col("host"), F.col("path"), rules)
    rows = rows.withColumns({"rule": rule, "ruled": verdict, "form": _form()})
    blocked = F.when(F.col("ruled").isNotNull(), (F.col("ruled") == "block").cast("int"))
    # A URL that many pages have is one example, so that verdicts don't change with repeats.
    known = rows.select("host", "path", "form", blocked.alias("blocked"))
    if examples is not None:
        host, path = host_and_path(F.col("url"))
        told = examples.select(host.alias("host"), path.alias("path"), F.col("blocked").cast("int").alias("blocked"))
        known = known.unionByName(told.where("blocked is not null").withColumn("form", _form()))
    templates = path_templates(known.groupBy("host", "path", "form").agg(F.max("blocked").alias("blocked")))
    return rows.join(templates, ["host", "form"], "left").select(
        page_id, "host", "path", "rule", F.coalesce("ruled", "told", F.lit("allow")).alias("verdict"),
        F.concat_ws("/", "template").alias("template"))
