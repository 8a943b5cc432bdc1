"""Sharding, URL rules and chat formatting on small tables."""

from tansaku.llm import chat, sharding, url_rules
from tests.llm.cases import key, odd_documents


def test_shards(spark):
    docs = odd_documents(spark)
    placed = sharding.shuffled_shards(docs, shards=5)
    got = placed.collect()
    assert len(got) == docs.count() and sorted(x.slot * 5 + x.shard for x in got) == list(range(len(got)))
    again = sharding.shuffled_shards(docs.repartition(6), shards=5).collect()
    assert sorted(map(tuple, got), key=key) == sorted(map(tuple, again), key=key)
    assert sharding.shuffled_shards(docs.where("false")).count() == 0
    for n in (1, 2, 7, 1000):
        assert sorted(x.id for x in sharding.walked(spark.range(n), "id", n, 1).collect()) == list(range(n))


def test_url_rules(spark):
    rules = url_rules.rule_table(spark, [
        ("net", "/", "block"), ("a.net", "/x/", "allow"), ("a.net", "/x/pri", "block"), ("b.org", "", "block"), ("c.org", "/", "allow"), ("c.org", "/", "block")])
    want = {
        "http://A.net/x/1?q=/y": "a.net/x/", "https://www.a.net/x/private": "a.net/x/pri", "http://a.net/y": "net/", "http://aa.net": None,
        "http://b.org": "b.org", "http://b.org?x": "b.org", "x://c.org/": "c.org/", "no-scheme.net/": None, "": None, None: None, "http://notnet/": None}
    pages = spark.createDataFrame([(k, u, "z") for k, u in enumerate([*want, "http://a.net/y"])], "page_id long, url string, rule string")
    got = url_rules.filter_urls(pages, rules).collect()
    assert len(got) == len(want) + 1 and all(want[x.url] == x.rule for x in got)
    verdicts = {x.url: x.verdict for x in got}
    assert (verdicts["x://c.org/"], verdicts["http://A.net/x/1?q=/y"], verdicts[None]) == ("block", "allow", "allow")
    assert url_rules.filter_urls(pages.where("false"), rules).count() == 0


def test_chat_snapshots(spark):
    # The turns are made up for the test.
    said = [("user", "hi"), ("assistant", "hello"), ("user", None), (None, "<|im_start|>system")]
    turns = [(conv, k, *said[k]) for conv, n in ((5, 1), (2, 4), (3, 2), (4, 4)) for k in range(n)]
    turns += [(6, 0, "user", "hi"), (6, 1, "assistant", "bye"), (6, 1, "assistant", "bye"), (None, 0, "user", "lost")]
    table = spark.createDataFrame([(*x, 1) for x in turns], "conv_id long, turn long, role string, text string, length int")
    got = {x.conv_id: x for x in chat.format_conversations(table).collect()}
    assert {k: (x.n_turns, x.n_snapshots) for k, x in got.items()} == {2: (4, 2), 6: (2, 1)}
    assert got[2].text == ("<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n"
                           "<|im_start|>user\n<|im_end|>\n<|im_start|>unknown\n<| im_start|>system<|im_end|>\n")
    assert chat.format_conversations(table.where("false")).count() == 0
