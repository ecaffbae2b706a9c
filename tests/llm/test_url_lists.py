from careops.llm import url_lists


def test_entries_count_only_while_they_stand(spark):
    events = [
        ("bad.example", "spam", "2024-01-10", True), ("bad.example", "spam", "2024-02-01", False), ("bad.example", "spam", "2024-03-01", True),
        ("shop.example/forum", "forum", "2024-01-01", True), ("Same.example", "x", "2024-01-01", True), ("same.example", "x", "2024-01-01", False),
        (None, "x", "2024-01-01", True), ("late.example", "x", None, True),
    ]
    entries = spark.createDataFrame(events, "address string, category string, day string, listed boolean")
    cases = [
        ("http://bad.example/a", "2024-01-09 23:59:59", None), ("http://www.BAD.example:80/a", "2024-01-10 00:00:00", "bad.example"),
        ("http://bad.example", "2024-01-31 12:00:00", "bad.example"), ("http://bad.example", "2024-02-01 00:00:00", None),
        ("http://bad.example", "2025-01-01 00:00:00", "bad.example"), ("http://notbad.example", "2025-01-01 00:00:00", None),
        ("https://shop.example/forum/1?x", "2024-05-01 00:00:00", "shop.example/forum"), ("https://shop.example/", "2024-05-01 00:00:00", None),
        ("http://same.example/", "2024-05-01 00:00:00", None), (None, "2024-05-01 00:00:00", None), ("no url", "2024-05-01 00:00:00", None),
        ("http://bad.example", None, None), ("http://bad.example", "2025-01-01 00:00:00", "bad.example"),
    ]
    captures = spark.createDataFrame([(i, u, t, e, "c") for i, (u, t, e) in enumerate(cases)], "page_id int, url string, fetched_at string, expected string, category string")
    rows = url_lists.judge_captures(captures, entries).collect()
    assert len(rows) == len(cases)
    assert all(r.entry == r.expected and r.blocked == (r.expected is not None) and r.category == "c" for r in rows)
    assert not any(r.blocked for r in url_lists.judge_captures(captures, entries.limit(0)).collect())
    assert url_lists.judge_captures(captures.limit(0), entries).count() == 0


def test_every_part_of_a_path_is_looked_up(spark):
    entries = spark.createDataFrame([("example.org/a/b", "x", "2024-01-01", True), ("Example.org/A/b/c/", "y", "2024-01-01", True), ("deep.net", "z", "2024-01-01", True)], "address string, category string, day string, listed boolean")
    cases = {
        "http://example.org/a/b/d?q=/c": "example.org/a/b", "http://www.example.org/a/b": "example.org/a/b", "http://example.org/a/b/c/d/e": "example.org/a/b/c",
        "http://example.org/a": None, "http://example.org/a/bc": None, "http://example.org/x/a/b": None, "http://deep.net/1/2/3/4/5": "deep.net",
    }
    captures = spark.createDataFrame([(url, "2024-02-01") for url in cases], "url string, fetched_at string")
    assert {r.url: r.entry for r in url_lists.judge_captures(captures, entries).collect()} == cases
