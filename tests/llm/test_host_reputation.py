"""URL parts, rules and shrunken host rates."""

from bookcurve.llm import host_reputation as hr


def test_parts_rules_and_reputation(spark):
    urls = ["HTTP://A.Example.NET/en/x?q=/de/", "http://example.net", "x://example.com/de/1", "x://b.org/fr/#a", None,
            "no scheme.net/", "x://notexample.com/de/", "x://y.com?u=http://a.net/"]
    bad = [f"http://spam.bad.com/{i}" for i in range(40)]
    pages = spark.createDataFrame(list(enumerate(urls + bad)), "page_id long, url string")
    outcomes = spark.createDataFrame([(8 + i, 0) for i in range(30)] + [(6, 1), (7, 1), (5, None)], "id long, good int")
    got = {r.id: (r.host, r.path, r.rule, r.verdict) for r in hr.judge_urls(pages, outcomes).collect()}
    assert got[0] == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert got[1][:3] == ("example.net", "", None)
    assert got[2] == ("example.com", "/de/1", "example.com/de/", "block")
    assert got[3] == ("b.org", "/fr/", "org/fr/", "allow")
    assert got[4][:3] == got[5][:3] == ("", "", None)
    assert got[6][:3] == ("notexample.com", "/de/", None) and got[7][:3] == ("y.com", "", None)
    assert got[47] == ("spam.bad.com", "/39", None, "block")
    assert len(got) == 48 and hr.judge_urls(pages.limit(0), outcomes).count() == 0
    assert {r.verdict for r in hr.judge_urls(pages.filter("page_id > 7"), outcomes.limit(0)).collect()} == {"allow"}


def test_registered_domains(spark):
    wanted = {"a.b.example.com": ("example.com", "com"), "example.com:8080": ("example.com", "com"), "example.com.": ("example.com", "com"),
              "x.shop.co.uk": ("shop.co.uk", "co.uk"), "www.asahi.or.jp": ("asahi.or.jp", "or.jp"), "ann.github.io": ("ann.github.io", "github.io"),
              "10.0.0.1": ("10.0.0.1", ""), "77.5.0.1:80": ("77.5.0.1", ""), "localhost": ("localhost", "localhost"), "": ("", ""),
              "taco.uk": ("taco.uk", "uk")}
    hosts = spark.createDataFrame([(h,) for h in wanted], "host string")
    got = {r.host: (r.domain, r.suffix) for r in hosts.select("host", *[c.alias(n) for c, n in zip(
        hr.registered_domain(hosts.host), ("domain", "suffix"))]).collect()}
    assert got == wanted


def test_posterior_by_hand(spark):
    """One host, domain and suffix each: the rate follows from the counts, the priors and their strengths."""
    pages = spark.createDataFrame([(i, f"h{i % 3}.com") for i in range(60)], "id long, host string")
    outcomes = [(i, int(i % 3 == 0 or i % 4 == 0)) for i in range(60)]
    got = {r.host: r for r in hr.host_reputation(pages, spark.createDataFrame(outcomes, "id long, good int")).collect()}
    counts = {k: [sum(g for i, g in outcomes if i % 3 == k), 20] for k in range(3)}

    def shrink(children, centres):
        noise = {k: c * (1 - c) for k, c in centres.items()}
        raw = sum((g - n * centres[k]) ** 2 / n - noise[k] for k, (g, n) in children.items()) / sum(
            noise[k] * (n - 1) for k, (g, n) in children.items())
        prior = 1 / min(max(raw, 0.001), 0.9) - 1
        return {k: (g + prior * centres[k]) / (n + prior) for k, (g, n) in children.items()}

    total = [sum(g for g, _ in counts.values()), 60]
    suffix = shrink({"com": total}, {"com": (total[0] + 1) / (total[1] + 2)})["com"]
    domains = shrink(counts, dict.fromkeys(counts, suffix))
    for k, rate in shrink(counts, domains).items():
        assert abs(got[f"h{k}.com"].rate - rate) < 1e-9
