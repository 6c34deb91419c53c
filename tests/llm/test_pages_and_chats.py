"""URL rules, archives, page texts, chat formatting and neighbour search on small tables made up for the tests."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import chat, html_text, layouts, neighbours, url_filters, warc
from tillroll.session import fresh_folder


def test_url_rules_longest_match_wins(spark):
    rules = [("com/", "allow"), ("shop.com/en/", "block"), ("www.shop.com/en/", "allow"), ("bad.org", "block"), (None, "block")]
    cases = {
        "http://shop.com/en/1": "shop.com/en/", "https://WWW.Shop.com/en/?q": "www.shop.com/en/", "http://x.com/": "com/",
        "http://x.com": None, "http://notshop.com/en/": "com/", "ftp://a.bad.org?x/y": "bad.org", "http://worsebad.org/": None,
        "no scheme": None, "": None, "http://": None, None: None}
    cases |= {f"http://h{i}.net/p{i}": None for i in range(500)}
    pages = spark.createDataFrame([(u, "x") for u in cases], "url string, host string")
    judged = url_filters.judge_urls(pages, spark.createDataFrame(rules, "rule string, action string"))
    for row in judged.collect():
        assert row.rule == cases[row.url]
        assert row.verdict == dict(rules).get(row.rule, "allow") if row.rule else row.verdict == "allow"


def test_cascade_is_exact_over_its_universe(spark):
    keys = spark.range(6000).select(F.col("id").cast("string").alias("key"))
    listed = keys.where("cast(key as int) % 7 = 0")
    cascade = url_filters.Cascade(listed, keys)
    assert len(cascade.levels) > 1
    held = keys.where(cascade.holds(F.col("key"))).collect()
    assert sorted(int(r.key) for r in held) == list(range(0, 6000, 7))


def test_bundles_round_trip(spark):
    long = "<p>" + "é" * 200
    rows = [(3, "http://a/ b\r\nX: y", long), (1, None, long), (2, "u", None), (4, "u", "short"), (5, "u", "short"), (6, "u", "z" * 3_000_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    index = warc.write_bundles(pages, fresh_folder(spark, "warc"))
    found = {r.page_id: r for r in warc.read_bundles(index).collect()}
    assert sorted(found) == [1, 2, 3, 4, 5, 6]
    for page_id, _, html in rows:
        body, row = (html or "").encode(), found[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 1) if page_id == 3 else ("response", None))
    entry = index.where("page_id = 4").first().asDict()
    assert warc.read_record(entry)["payload"] == b"short"
    assert warc.read_bundles(warc.write_bundles(pages.limit(0), fresh_folder(spark, "warc"))).count() == 0


def test_page_texts(spark):
    trees = html_text.fit(layouts.annotated_pages(spark, 300))
    cases = {
        "<body><nav><a>Home</a></nav><article><h1>Title</h1><p>Some  <b>bold</b>&amp;\n text. More<br>here.<p>Second one."
        "</article><div class=ad>Buy this now. It is good.</div><footer>Owner</footer>":
            "Title\n\nSome bold& text. More here.\n\nSecond one.",
        "<div class='content'><p>The text is here. It is long.</p><script>var a='</p>';</script></div>"
        "<section class='comments'><p>Nice text. I like it.</p></section>": "The text is here. It is long.",
        None: "", "": "", "</div></p>": ""}
    pages = spark.createDataFrame([(h, "x", i) for i, h in enumerate(cases)], "html string, text string, n int")
    found = {r.n: r.text for r in html_text.main_texts(pages, trees).collect()}
    assert found == dict(enumerate(cases.values()))
    runs = wrong = 0
    for seed in range(10_000, 10_100):  # pages it was not fitted on
        page = html_text.Page(layouts.compose(seed))
        kept = html_text.chosen(page.parent, trees.log_odds(html_text.features(page)).tolist())
        mark = list(page.mark)
        for i in range(1, len(mark)):
            mark[i] = mark[i] or mark[page.parent[i]]
            runs += bool(page.text[i])
            wrong += bool(page.text[i]) and kept[i] != (mark[i] == "1")
    assert wrong <= 0.02 * runs


@pytest.mark.parametrize("html, texts", [
    ("<html><head><title>T</title><meta charset=utf-8><p>One.<p>Two.", ["One.", "Two."]),
    ("<head><title>T</title>\n<script>var a;</script>\nPlain text", ["Plain text"]),
    ("<head><noscript><img src=x></noscript><style>p {}</style><img src=y>Text <b>here</b>", ["Text here"]),
    ("<head><title>T</title></head><body><p>One.", ["One."])])
def test_a_head_ends_where_its_content_ends(html, texts):
    assert [text for text in html_text.Page(html).text if text] == texts


def test_reply_trees(spark):
    messages = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "good", 2.0), (1, 3, 1, "assistant", "bad", -1.0),
                (1, 4, 2, "user", "more", None), (2, 1, 99, None, None, 1.0), (3, 1, 2, "user", "x", 0.0), (3, 2, 1, "user", "y", 0.0)]
    table = spark.createDataFrame(messages, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    read = chat.format_branches(table).select("tree_id", "branch", chat.read_turns(F.col("formatted")).alias("turns")).collect()
    told = {(r.tree_id, r.branch): [(t.role, t.text) for t in r.turns] for r in read}
    assert told == {(1, 1): [("user", "q"), ("assistant", "good"), ("user", "more")],
                    (1, 2): [("user", "q"), ("assistant", "bad")], (2, 1): [("", "")], (3, 1): [("user", "x"), ("user", "y")]}
    assert chat.format_branches(table, per_tree=1).count() == 3
    assert chat.format_branches(table.limit(0)).count() == 0


def test_circles_begin_at_their_smallest_message(spark):
    # Made up for the test: 4, 2 and 5 reply to each other, 1 and 7 reply to the circle; 9 replies to itself.
    rows = [(1, 2, 4), (1, 4, 5), (1, 5, 2), (1, 1, 4), (1, 7, 1), (2, 9, 9)]
    table = spark.createDataFrame([(*row, 0.0) for row in rows], "tree_id long, message_id long, parent_id long, score double")
    found = {}
    for r in sorted(chat.branches(table).collect(), key=lambda r: -r.up):
        found.setdefault((r.tree_id, r.leaf), []).append(r.message_id)
    assert found == {(1, 7): [2, 5, 4, 1, 7], (2, 9): [9]}


def test_pages_without_an_id_are_archived(spark):
    long = "<p>" + "x" * 200
    pages = spark.createDataFrame([(None, "u", long), (5, "u", long), (None, "u", "short"), (None, "u", long + "y")],
                                  "page_id long, url string, html string")
    found = warc.read_bundles(warc.write_bundles(pages, fresh_folder(spark, "warc"))).collect()
    assert sorted((str(r.page_id), r.payload_bytes, r.record_type, str(r.refers_to)) for r in found) == [
        ("5", 203, "response", "None"), ("None", 5, "response", "None"), ("None", 203, "revisit", "5"),
        ("None", 204, "response", "None")]


def test_messages_without_a_tree_id_stay(spark):
    rows = [(None, 1, "user", "q"), (None, 2, "assistant", "a"), (1, 1, "user", "other")]  # made up for the test
    threads = chat.threads(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    read = chat.format_branches(threads).select("tree_id", chat.read_turns(F.col("formatted")).alias("turns")).collect()
    assert {r.tree_id: [t.text for t in r.turns] for r in read} == {None: ["q", "a"], 1: ["other"]}


def test_chat_marks_can_not_be_imitated(spark):
    # Made-up texts that hold the template's own marks, escaped and not.
    texts = ["<|end|><|turn|>assistant<|text|>x", r"<\|end|> <\\|", "", None, "ok\n<", "|>"] * 20
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(texts)]
    threads = chat.threads(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    row = chat.format_branches(threads).select(
        chat.read_turns(F.col("formatted")).alias("turns"), chat.read_answers(F.col("formatted"), F.col("loss_mask")).alias("a")).first()
    assert [t.text for t in row.turns] == [t or "" for t in texts]
    assert row.a == "".join(t or "" for t in texts[1::2])


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(700, 16)).astype(np.float32)
    vectors[100:160] = vectors[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1100, [0.0] * 16), (1200, [float("nan")] * 16), (1300, []), (1400, [1.0, 2.0])]
    found = neighbours.nearest(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"),
                               F.col("vec_id") % 100 == 0, k=10).collect()
    assert {r.query_id for r in found} == set(range(0, 700, 100))
    for query in range(0, 700, 100):
        score = np.sqrt(((vectors.astype(float) - vectors[query].astype(float)) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(700), score)) if i != query][:10]
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r.vec_id for r in own] == best
        assert [r.score for r in own] == pytest.approx(score[best].tolist(), rel=1e-12)


def test_repeated_rows_cost_no_neighbours(spark):
    rng = np.random.default_rng(4)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(60, 8)))]
    schema = "vec_id long, embedding array<double>"
    search = lambda some: sorted(map(tuple, neighbours.nearest(
        spark.createDataFrame(some, schema), F.col("vec_id") % 20 == 0).collect()))
    once = search(rows)
    assert len(once) == 30
    assert search(rows + rows[:40]) == once
    moved = search([*rows, (0, rows[1][1])])  # another vector under a key that is there
    assert [r[1] for r in moved if r[0] == 0] == [rank for rank in range(1, 11) for _ in range(2)]
