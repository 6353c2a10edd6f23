from clinark.llm.urls import judge_urls

URLS = {  # url: host, path, rule
    None: ("", "", None), "": ("", "", None), "no scheme.net/": ("", "", None), "http://A.B.Net/x?y=/": ("a.b.net", "/x", "net/"),
    "https://net": ("net", "", None), "x://example.net/en/1#a": ("example.net", "/en/1", "example.net/en/"),
    "x://badexample.com/de/": ("badexample.com", "/de/", None), "x://m.example.com/de/1://2": ("m.example.com", "/de/1://2", "example.com/de/"),
    "http://É.org/fr/?q": ("É.org", "/fr/", "org/fr/"), "http://x.org?a://b.net/": ("x.org", "", None),
}


def test_rules(spark):
    rows = judge_urls(spark.createDataFrame([(k, u) for k, u in enumerate(URLS)], "page_id long, url string")).collect()
    assert {r.page_id: (r.host, r.path, r.rule) for r in rows} == dict(enumerate(URLS.values()))
    told = {r.rule: r.verdict for r in rows if r.rule}
    assert told == {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def test_templates_decide_what_no_rule_does(spark):
    rules = tuple((f"shop.test/buy/{k}", "block") for k in range(10, 90)) + tuple((f"shop.test/read/{k}", "allow") for k in range(10, 90))
    urls = [f"http://shop.test/{part}/{k}/{word}" for part in ("buy", "read") for k in range(100) for word in ("a", "b")]
    urls += [f"http://shop.test/buy/name{'abcdefghij'[k % 10]}{'klmnopqrst'[k // 10]}" for k in range(60)] + [None, "http://new.test/buy/1"]
    rows = judge_urls(spark.createDataFrame([(1, u) for u in urls], "page_id int, url string"), rules=rules).collect()
    assert len(rows) == len(urls)
    free = {(r.path, r.verdict, r.template) for r in rows if r.host == "shop.test" and r.rule is None}
    assert ("/buy/7/a", "block", "/buy/*/a") in free and ("/read/7/a", "allow", "/read/*/a") in free
    assert {t for p, _, t in free if p.startswith("/buy/name")} == {"/buy/*"}
    assert [r.verdict for r in rows if r.host in ("", "new.test")] == ["allow"] * 2


def test_unlabelled_branches_are_not_judged_by_their_siblings(spark):
    urls = [f"http://m.example.com/{part}/{k}" for part in ("de", "en", "fr") for k in range(12)]
    urls += [f"http://example.net/en/{k}" for k in range(12)]
    for times in (1, 10):
        pages = spark.createDataFrame([(1, u) for u in urls * times], "page_id int, url string")
        rows = judge_urls(pages).collect()
        assert len(rows) == len(urls) * times
        assert {r.path.split("/")[1] for r in rows if r.verdict == "block"} == {"de"}


def test_labelled_pages_block_a_section_of_a_host_without_rules(spark):
    urls = [f"http://news.test/{part}/{k}/x" for part in ("win-prizes", "sport", "culture") for k in range(80)]
    told = [(u, int("win-prizes" in u)) for u in urls[::2]] + [("http://news.test/sport/1/x", None), (None, 1)]
    examples = spark.createDataFrame(told, "url string, blocked int")
    for times in (1, 5):
        pages = spark.createDataFrame([(1, u) for u in urls * times], "page_id int, url string")
        rows = judge_urls(pages, examples=examples).collect()
        assert len(rows) == len(urls) * times
        assert {(r.path.split("/")[1], r.verdict) for r in rows} == {("win-prizes", "block"), ("sport", "allow"), ("culture", "allow")}


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0
