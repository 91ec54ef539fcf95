"""Archives, main texts, URL verdicts and quoted conversations."""

import base64
import hashlib
import os
import random
import tracemalloc
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from dqforge.llm import html_text, quotes, url_filter, warc


def test_archive_gives_back_every_record(spark, scratch):
    html = ["<p>a</p>", "<p>a</p>", None, "", "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nx", "<p>a</p>", "long " * 40_000]
    rows = [(i, f"http://x/{i}" if i else None, h) for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit(1))
    found = {r.page_id: r for r in warc.archive_pages(pages, f"{scratch}/archive").collect()}
    for i, h in enumerate(html):
        data = (h or "").encode()
        keep = max(j for j, other in enumerate(html) if (other or "") == (h or ""))
        assert found[i].payload_bytes == len(data)
        assert found[i].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (found[i].record_type, found[i].refers_to) == (("response", None) if i == keep else ("revisit", keep))
    assert spark.read.parquet(f"{scratch}/archive/payloads").count() == len({h or "" for h in html})
    records = warc.records_of(spark, f"{scratch}/archive")
    warc.write_files(records, f"{scratch}/files")
    read = sorted((bytes(r.header), bytes(r.payload)) for r in warc.read_files(spark, f"{scratch}/files").collect())
    revisit = lambda r: b"WARC-Type: revisit" in bytes(r.header)
    assert read == sorted((bytes(r.header), b"" if revisit(r) else bytes(r.payload)) for r in records.collect())
    assert warc.archive_pages(pages.limit(0)).count() == 0


def test_main_text():
    page = """<html><head><title>T</title></head><body><header>Top</header><nav><a>Menu</a></nav><div class="cookie-notice">Accept</div>
    <article><header><h1>Head&amp;line</h1></header><p>One <b>two</b>&nbsp;  three<br>four<p>Five<script>var a="</p>";</script>
    <form><input>Send</form><div class="comments"><p>First!</p></div><ul><li>a<li>b</ul></article><aside>More</aside><footer>End</footer>"""
    assert html_text.extract(page) == "Head&line\n\nOne two three four\n\nFive\n\na\n\nb"
    assert html_text.extract("") == "" and html_text.extract("plain &lt; text") == "plain < text"
    assert html_text.extract("<p>a < b</p><!-- x") == "a < b"
    assert html_text.extract("<div>" * 30_000 + "deep") == "deep"


def test_wrapper_separates_template_from_content(spark):
    # Made-up pages of one host, without any element that names the content.
    page = lambda i: f"<body><div class=top><p>Welcome to our site</p></div><div class=text><p>Story {i}</p><p>Body {i * 7}</p><p>Read on</p></div></body>"
    rows = [(i, f"http://h.example/{i}", page(i)) for i in range(8)] + [(50, None, None), (51, "http://h.example/x", "")]
    found = {r.page_id: r for r in html_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[i].text == f"Story {i}\n\nBody {i * 7}" for i in range(8))
    assert found[50].text == found[51].text == "" and found[50].n_chars == 0 and len(found) == 10


def test_template_texts_are_recognised_in_every_layout_and_despite_copies(spark):
    # Made-up pages of one host: many copies of one page, and two layouts beside pages with an article.
    story = lambda i: f"<body><div class=text><p>Welcome to our site</p><h1>Story {i}</h1><p>Body {i * 7}</p></div></body>"
    offer = lambda i: f"<body><section><h2>Offer {i}</h2><p>Price {i * 3}</p><p>Order now</p></section></body>"
    essay = lambda i: f"<body><article><h1>Essay {i}</h1><p>Thought {i * 5}</p><p>The end</p></article></body>"
    pages = [story(0)] * 60 + [f(i) for i in range(1, 7) for f in (story, offer, essay)]
    texts = ["Story 0\n\nBody 0"] * 60
    texts += [t for i in range(1, 7) for t in (f"Story {i}\n\nBody {i * 7}", f"Offer {i}\n\nPrice {i * 3}", f"Essay {i}\n\nThought {i * 5}\n\nThe end")]
    # The only page of its layout is rid of the host's texts, too.
    pages.append("<body><div class=text><p>Welcome to our site</p><p>Imprint</p></div><div class=map><p>Way</p></div></body>")
    texts.append("Imprint\n\nWay")
    rows = [(i, f"http://h.example/{i}", page) for i, page in enumerate(pages)]
    found = html_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == dict(enumerate(texts))


def test_alignment_chooses_the_content_of_pages_with_an_article():
    # Made-up pages whose article element is a teaser that never changes; the stories are elsewhere.
    page = lambda i: f"<body><article><p>Join our club</p></article><div class=story><h1>Story {i}</h1><p>Body {i * 7}</p><p>More {i * 9}</p></div></body>"
    content = html_text.induce([page(i) for i in range(5)])
    assert html_text.extract(page(8), content) == "Story 8\n\nBody 56\n\nMore 72"
    assert html_text.extract("<main>Other build</main><p>x</p>", content) == "Other build"


def test_url_verdicts(spark, odd):
    urls = {
        "http://A.Example.NET/en/1": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://b.net/x": ("b.net", "/x", "net/", "block"),
        "http://net?x": ("net", "", None, "allow"),
        "x://example.com/de/a?b#c": ("example.com", "/de/a", "example.com/de/", "block"),
        "http://badexample.com/de/1": ("badexample.com", "/de/1", None, "allow"),
        "http://w.org/fr/1?u=a://b": ("w.org", "/fr/1", "org/fr/", "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(i, u) for i, u in enumerate(urls)]
    found = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string").withColumn("host", F.lit(1))).collect()}
    for i, u in rows:
        r = found[i]
        assert (r.host, r.path, r.rule, r.verdict) == urls[u], u


def test_templates_reject_where_labels_are_blocked(spark):
    # Made-up addresses: known ones of one branch are nearly always blocked, those of another never.
    known = [(f"http://h.example/win/{i}/{i * 3}", "block") for i in range(60)] + [(f"http://h.example/news/{i}", "allow") for i in range(9)]
    urls = ["http://h.example/win/999/5", "http://h.example/news/77", "http://h.example/other/1", "http://i.example/win/1/a"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r for r in url_filter.judge_urls(pages, labelled=spark.createDataFrame(known, "url string, verdict string")).collect()}
    assert [found[i].verdict for i in range(4)] == ["block", "allow", "allow", "allow"]
    assert found[0].template == "/win/*/*" and found[0].purity > 0.9 and found[1].purity < 0.5
    assert found[0].rule is None


def templates_of(rows):
    """The tree of path templates, one address at a time."""
    known = {}
    for host, path, verdict in rows:
        blocked, labelled = known.get((host, path), (0, 0))
        known[host, path] = max(blocked, int(verdict == "block")), max(labelled, int(verdict is not None))
    placed = {key: ("", "") for key in known}
    for depth in range(url_filter.TREE_DEPTH):
        value = {key: (key[1].split("/")[1:] + [None] * 9)[depth] for key in known}
        below = Counter((key[0], placed[key][1], value[key]) for key in known)
        for key, (_, template) in list(placed.items()):
            if value[key] is not None:
                usual = below[key[0], template, value[key]] >= url_filter.LEAST_ADDRESSES
                placed[key] = template, template + "/" + (value[key] if usual else "*")
    smoothed = lambda pairs: (sum(b for b, _ in pairs) + 2) / (sum(n for _, n in pairs) + 4)
    branches, nodes = defaultdict(list), defaultdict(set)
    for key, (above, template) in placed.items():
        branches[key[0], above, template].append(known[key])
        nodes[key[0], above].add(template)
    purity = {}
    for (host, above), templates in nodes.items():
        usual = smoothed([pair for t in templates for pair in branches[host, above, t]])
        labels = {t: sum(n for _, n in branches[host, above, t]) for t in templates}
        alike = [t for t in templates if labels[t] and abs(smoothed(branches[host, above, t]) - usual) <= 2 * (usual * (1 - usual) / labels[t]) ** 0.5]
        merged = smoothed([pair for t in alike for pair in branches[host, above, t]])
        purity |= {(host, t): merged if t in alike else smoothed(branches[host, above, t]) for t in templates}
    return {key: (template, purity[key[0], template]) for key, (_, template) in placed.items()}


def test_templates_match_brute_force(spark):
    r = random.Random(2)
    rows = []
    for _ in range(1500):
        path = "/" + "/".join(r.choice(["a", "b", "shop", str(r.randrange(40)), str(r.randrange(999))]) for _ in range(r.randrange(4)))
        rows.append((r.choice("hij"), path, r.choice([None, "allow", "block" if "/b" in path else "allow"])))
    found = url_filter.learn_templates(spark.createDataFrame(rows, "host string, path string, verdict string")).collect()
    expected = templates_of(rows)
    assert {(row.host, row.path): row.template for row in found} == {key: template for key, (template, _) in expected.items()}
    assert all(abs(row.purity - expected[row.host, row.path][1]) < 1e-9 for row in found) and len(found) == len(expected)


def test_blocked_branches_do_not_speak_for_others_however_large_a_host(spark):
    # Made-up addresses: a rule blocks one branch of each host, at the top or far below; nothing is known of the rest.
    rules = (url_filter.Rule("a.example", "/de/", "block"), url_filter.Rule("b.example", "/1/2/3/4/5/", "block"))
    urls = [f"http://a.example/de/{i}" for i in range(60)] + [f"http://a.example/topic{chr(97 + i)}/{i}" for i in range(26)] + [f"http://a.example/{'x' * i}/1" for i in range(1, 9)]
    urls += [f"http://b.example/1/2/3/4/5/{i}" for i in range(60)] + [f"http://b.example/1/2/3/4/{c}/x" for c in "cdefg"]
    found = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    assert len(found) == len(urls)
    assert all((r.verdict == "block") == (r.rule is not None) for r in found)
    assert {r.template for r in found if r.host == "a.example" and r.rule is None}.isdisjoint({r.template for r in found if r.rule})


def test_conversations_are_found_from_quotes(spark):
    # A made-up mail thread: 3 answers 1, 4 answers 3 and quotes what 3 quoted.
    rows = [
        (1, 1, "a", "Shall we meet?\nOn Monday?"),
        (1, 2, "b", "Something else"),
        (1, 3, "c", "On Friday a wrote:\n> Shall we  meet?\n> On monday\n\nYes, gladly."),
        (1, 4, "a", "> > Shall we meet?\n> Yes, gladly.\n\nFine"),
        (1, 5, "d", "> nobody said this\nHm"),
        (2, 1, "x", None),
        (2, 1, "x", None),
        (None, 1, "x", "lost"),
    ]
    found = {(r.conv_id, r.turn): r for r in quotes.build_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert len(found) == 7
    assert [(found[1, t].reply_to, found[1, t].thread, found[1, t].depth) for t in range(1, 6)] == [(None, 1, 0), (None, 2, 0), (1, 1, 1), (3, 1, 2), (None, 5, 0)]
    assert found[1, 3].text == "Yes, gladly." and found[1, 4].text == "Fine" and found[2, 1].text == ""


def test_conversations_keep_every_message(spark):
    # Made-up messages that quote earlier turns, some far back, some twice in one turn.
    r = random.Random(5)
    rows, expected = [], []
    for conversation in range(12):
        lines = []
        for turn in range(12):
            for copy in range(1 + (turn % 5 == 3)):
                own = f"{r.choice('abcdef')} said {conversation} {turn} {copy}"
                at = r.choice([None, *range(turn)])
                quote = "" if at is None else "> " + r.choice([x for t, x in lines if t == at]) + "\n\n"
                rows.append((conversation, turn, "x", quote + own))
                expected.append((conversation, turn, own, at))
                lines.append((turn, own))
    rows += [(1, None, "x", "> nothing\nno turn"), (None, 1, "x", "no conversation"), (None, None, None, None), rows[5], rows[5]]
    expected += [(1, None, "no turn", None), (None, 1, "no conversation", None), (None, None, "", None), expected[5], expected[5]]
    found = quotes.build_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("number", F.lit(1))).collect()
    assert Counter((m.conv_id, m.turn, m.text, m.reply_to) for m in found) == Counter(expected)
    assert all((m.thread is None) == (m.conv_id is None or m.turn is None) for m in found)


def test_deeper_quotes_tell_if_the_first_level_is_unknown(spark):
    # A made-up thread whose second message is missing.
    rows = [(1, 1, "a", "First"), (1, 3, "c", "> > First\n> Lost\n\nThird")]
    found = quotes.build_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {m.turn: m.reply_to for m in found.collect()} == {1: None, 3: 1}
    assert quotes.build_conversations(found.limit(0)).count() == 0


def test_article_text_is_kept_whatever_its_class_contains():
    page = """<article><p class="social-policy">One</p><section id="menu-of-the-week">Two</section><div class="ad-free-zone x">Three</div>
    <div class="story cookie-notice">No</div><div id=sidebar_left-2>No</div><p class="comment-list">No</p></article>"""
    assert html_text.extract(page) == "One\n\nTwo\n\nThree"


def test_unclosed_tags_take_memory_in_proportion():
    page = "<font size=2>word " * 60_000
    tracemalloc.start()
    assert len(html_text.extract(page).split()) == 60_000
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 200e6


def test_pages_with_clashing_columns_and_without_rows(spark):
    pages = spark.createDataFrame([(1, "http://h/1", "<p>x</p>", 5, 6)], "page_id long, url string, html string, host int, content int")
    assert [r.text for r in html_text.extract_pages(pages).collect()] == ["x"]
    assert html_text.extract_pages(pages.limit(0)).count() == url_filter.judge_urls(pages.limit(0)).count() == 0


def test_pipeline_on_odd_tables(spark, odd):
    import corpus_pipeline

    result = corpus_pipeline.run(spark, odd)
    documents = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    kept = {r.doc_id for r in result.collect()}
    assert 0.7 * documents.count() < len(kept) < documents.count()
    assert not kept & {r.doc_id for r in documents.where("text IS NULL").collect()}
