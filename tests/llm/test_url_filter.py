"""The address classifier on addresses that it has not seen, and rules against a plain search."""

from pyspark.sql import functions as F

from nodflow.llm import url_filter


def test_most_unseen_addresses_are_judged_right(spark):
    known = url_filter.labelled_addresses(spark)
    unseen = F.crc32("url") % 5 == 0
    judged = url_filter.judge_urls(known.where(unseen), known.where(~unseen), rules={})
    right = judged.select(((F.col("verdict") == "block") == (F.col("blocked") == 1)).cast("int").alias("right"))
    assert right.agg(F.avg("right")).first()[0] > 0.75


def plain_verdict(url, rules):
    """Host, path and longest fitting rule of an address, by string search."""
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    end = min((rest.find(c) for c in "?#" if c in rest), default=len(rest))
    host, slash, path = rest[:end].partition("/")
    host, path = "".join(c.lower() if "A" <= c <= "Z" else c for c in host), slash + path
    fitting = [r for r in rules if ("." + host).endswith("." + r.split("/")[0]) and path.startswith("/" + r.split("/", 1)[1])]
    return host, path, max(fitting, key=len, default=None)


def test_rules_match_a_plain_search(spark):
    hosts = ["example.net", "A.EXAMPLE.net", "badexample.net", "net", "example.com", "x.y.example.com", "org", "a.org", "É.org", ""]
    paths = ["", "/", "/en", "/en/", "/en/a?b", "/de/x#y", "/fr/\nz", "?q=/en/", "#/fr/", "//fr/", "/a://b.net/en/"]
    urls = [f"http://{h}{p}" for h in hosts for p in paths] + [None, "", "no address", "://", "example.net/en/"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls * 2)], "page_id long, url string")  # every address twice
    unlabelled = spark.createDataFrame([], "url string, blocked int")
    got = url_filter.judge_urls(pages, unlabelled).collect()
    assert len(got) == 2 * len(urls)
    for row in got:
        host, path, rule = plain_verdict(row.url, url_filter.RULES)
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, rule, url_filter.RULES.get(rule, "allow")), row.url


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, url string, Rule int")
    judged = url_filter.judge_urls(pages, url_filter.labelled_addresses(spark))
    assert judged.columns == ["page_id", "url", "host", "path", "rule", "verdict"] and judged.count() == 0
