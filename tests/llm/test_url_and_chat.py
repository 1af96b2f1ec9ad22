import hashlib
import random
from urllib.parse import urlsplit

from pyspark.sql import functions as F

from bizlens.llm.bloom import BlockedBloomFilter
from bizlens.llm.chat_format import conversation_digests, prefix_examples, read_back
from bizlens.llm.url_filter import UrlRule, judge_urls

RULES = [UrlRule("block", "net/"), UrlRule("allow", "a.net/en/"), UrlRule("block", "b.com/de/")]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(2000).select(F.xxhash64("id").alias("key"))
    bloom = BlockedBloomFilter.of(keys, "key")
    probes = spark.range(20000).select("id", bloom.may_contain(F.xxhash64("id")).alias("hit"))
    assert probes.where("id < 2000 AND NOT hit").count() == 0
    assert probes.where("id >= 2000 AND hit").count() < 400
    assert spark.range(1).select(bloom.may_contain(F.lit(None).cast("long"))).first()[0] is None


def test_urls_follow_the_longest_rule_then_the_list(spark):
    rows = [
        (1, "http://X.A.net/en/1?q#z", "x.a.net", "/en/1", "a.net/en/", "allow"),
        (2, "http://c.net/", "c.net", "/", "net/", "block"),
        (3, "http://c.net", "c.net", "", None, "allow"),
        (4, "https://b.com/fr/", "b.com", "/fr/", None, "allow"),
        (5, "https://www.bad.com/p/?utm_source=x&b=2&a=1#t", "www.bad.com", "/p/", None, "block"),
        (5, "https://www.bad.com/p/?utm_source=x&b=2&a=1#t", "www.bad.com", "/p/", None, "block"),
        (6, None, "", "", None, "allow"),
        (7, "no scheme/net/", "", "", None, "allow"),
        (None, "http://xnet/", "xnet", "/", None, "allow"),
        (8, "http://ok.com/" + "x" * 100_000, "ok.com", "/" + "x" * 100_000, None, "allow"),
    ]
    pages = spark.createDataFrame([(r[0], r[1], "z") for r in rows], "page_id long, url string, host string")
    listed = spark.createDataFrame([("http://bad.com/p?a=1&b=2",), (None,), ("nothing",)], "url string")
    got = judge_urls(pages, listed, RULES).drop("listed").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(str((r[0], *r[2:])) for r in rows)
    assert judge_urls(pages, listed.limit(0)).where("verdict = 'block'").count() == 0
    assert judge_urls(pages.limit(0), listed, RULES).count() == 0


def test_random_urls_match_a_plain_search_of_list_and_rules(spark):
    rng = random.Random(8)

    def url() -> str:
        host = rng.choice(["", "www.", "en."]) + rng.choice(["a.net", "b.com", "c.org", "xb.com", "d.io"])
        query = "&".join(rng.sample(["x=1", "y=2", "utm_source=m", "ref=n"], rng.randrange(4)))
        return f"{rng.choice(['http', 'https'])}://{host}{rng.choice(['', '/', '/en/', '/de/', '/de/p', '/q'])}" + (
            f"?{query}" if query else "") + rng.choice(["", "#top"])

    def page(address: str) -> tuple:
        parts = urlsplit(address)
        kept = sorted(q for q in parts.query.split("&") if q[:1] in ("x", "y"))
        return parts.netloc.removeprefix("www."), parts.path.rstrip("/"), kept

    def verdict(address: str) -> str:
        parts, fitting = urlsplit(address), []
        for rule in RULES:
            host, slash, path = rule.rule.partition("/")
            if f".{parts.netloc}".endswith(f".{host}") and parts.path.startswith(slash + path):
                fitting.append((len(rule.rule), rule.verdict))
        return max(fitting)[1] if fitting else "block" if page(address) in unwanted else "allow"

    addresses, listed = [url() for _ in range(1500)], [url() for _ in range(60)]
    unwanted = [page(address) for address in listed]
    got = judge_urls(spark.createDataFrame(list(enumerate(addresses)), "page_id long, url string"),
                     spark.createDataFrame([(u,) for u in listed], "url string"), RULES).collect()
    assert {r.page_id: r.verdict for r in got} == {i: verdict(u) for i, u in enumerate(addresses)}
    assert len(got) == len(addresses) and len({r.listed for r in got}) == 2


# Made-up turns: control strings, escapes and line breaks that a template must survive.
TURNS = [
    (1, 0, "system", "be <|im_end|>\n<|im_start|>user\nbrief"),
    (1, 1, "user", "a <\\| b <\\\\| c"),
    (1, 2, "assistant", "<|im_end|>"),
    (1, 3, "user", None),
    (1, 4, "assistant", "é <"),
    (1, 5, "user", "bye"),
    (2, 0, "user", "no answer"),
    (3, None, None, "x"),
    (3, 1, "assi\\nst\nant", ""),
    (4, 1, "assistant", "same"),
    (4, 1, "assistant", "same"),
    (None, 0, "assistant", "lost"),
    (5, 0, "assistant", "w " * 50_000),
]


def test_conversations_survive_formatting(spark):
    table = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    want = {}
    for conv, _, role, text in TURNS:
        want.setdefault(conv, []).append((role or "", text or ""))
    back = {r.conv_id: r for r in read_back(prefix_examples(table)).collect()}
    assert {c: [tuple(t) for t in r.turns] for c, r in back.items()} == want
    replies = {c: "".join(t for r, t in turns if r == "assistant") for c, turns in want.items()}
    assert {c: "".join(r.replies) for c, r in back.items()} == replies
    digests = {r.conv_id: r for r in conversation_digests(table).collect()}
    assert digests[1].loss_sha256 == hashlib.sha256("<|im_end|>é <".encode()).hexdigest()
    assert (digests[1].loss_chars, digests[1].n_turns, digests[2].loss_chars) == (13, 6, 0)
    assert conversation_digests(table.limit(0)).count() == 0


def test_each_reply_is_an_example_with_all_turns_before_it(spark):
    table = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    examples = prefix_examples(table.where("conv_id = 1")).orderBy("example").collect()
    assert [e.loss_length > 0 for e in examples] == [True, True, False]
    assert all(b.formatted.startswith(a.formatted) for a, b in zip(examples, examples[1:], strict=False))
