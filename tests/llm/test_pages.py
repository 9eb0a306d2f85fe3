import hashlib
import time
from collections import defaultdict

import pytest

from ratesignals.llm.page_text import extract_text, main_text, subtrees
from ratesignals.llm.warc import SEGMENT_BYTES, chunked, dechunked, read_archives, write_archives
from ratesignals.session import fresh_dir

PAGE = ("<html><head><title>t</title><style>p{}</style></head><body><nav><a href=/>Menu</a></nav><article><h1>A &amp; B</h1><p>One <b>two\n"
        " three</b><br>four<p>Five &eacute;<div class='comments'><p>Nice!</div><script>x='</p>'</script></article><footer>end</footer>")


def test_article_text():
    assert main_text(PAGE, set()) == "A & B\nOne two three four\nFive é"
    assert main_text("", set()) == "" and main_text("a < b <p>c</b>", set()) == "a < b\nc"


def test_only_whole_class_names_mark_an_element():
    for name in ("content has-sidebar", "share-price", "notice-text", "adverb", "commentary"):
        assert main_text(f"<article><div class='{name}'>Story</div></article>", set()) == "Story"
    for name in ("ad", "x site-footer", "share-buttons", "reader_comments", "Cookie-Banner"):
        assert main_text(f"<article>Story<div class='{name}'>Other</div></article>", set()) == "Story"
    assert main_text("<article>Story</article><aside><article>More stories</article></aside>", set()) == "Story"


def test_time_grows_with_the_page_alone():
    for part in ("<a ", "<div>", "<article>", "<p><b>", "</x><i>", "<a \"<b'", "<!"):
        start = time.process_time()
        page = part * 30_000
        main_text(page, {1}), subtrees(page)
        assert time.process_time() - start < 20


def test_template_equals_a_plain_count(spark):
    """Flat pages of boxes: a box stays if too few texts of its host have it."""
    boxes = {(host, k): sorted({(k * step) % 7 for step in range(1, 4 + host)}) for host in range(3) for k in range(4 + 9 * host)}
    rows = [(100 * host + k, f"https://h{host}.example:80/{k}", f"<p>Page {k}</p>" + "".join(f"<div>Box {b}</div>" for b in own))
            for (host, k), own in boxes.items()]
    pages, seen = defaultdict(int), defaultdict(int)
    for (host, _), own in boxes.items():
        pages[host] += 1
        for b in own:
            seen[host, b] += 1
    expected = {100 * host + k: "\n".join([f"Page {k}", *(f"Box {b}" for b in own if seen[host, b] < min(10, max(3, -(-pages[host] // 2))))])
                for (host, k), own in boxes.items()}
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = extract_text(table.selectExpr("*", "1 as row", "'x' as host", "2 as template")).collect()
    assert {r["page_id"]: r["text"] for r in found} == expected
    assert extract_text(table.limit(0)).count() == 0


def test_recurring_elements_are_cut(spark):
    rows = [(k, f"http://one.example/{k}", f"<body><div>Our shop</div><div><p>Story {k}</p></div></body>") for k in range(12)]
    rows += [(50, "http://two.example/", rows[0][2]), (60, None, None), (61, "x", "")]
    found = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {k: f"Story {k}" for k in range(12)} | {50: "Our shop\nStory 0", 60: "", 61: ""}


def test_recurring_articles_stay(spark):
    story = "<div><p>" + "The story goes on. " * 9 + "</p></div>"
    box = "<div>Read more</div>"
    rows = [(k, f"http://one.example/{k}", f"<main><p>Day {k}</p><div><article>{story}</article></div></main>") for k in range(12)]
    rows += [(20 + k, f"http://two.example/{k}", f"<article><p>By author {k}</p>{story}{box}</article>") for k in range(12)]
    found = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    text = ("The story goes on. " * 9).strip()
    assert found == {k: f"Day {k}\n{text}" for k in range(12)} | {20 + k: f"By author {k}\n{text}" for k in range(12)}


def test_archives_round_trip(spark):
    long = "WARC/1.1\r\n\r\né" * 9000
    rows = [(1, "http://a b/", "x" * 1000), (2, None, "x" * 1000), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (6, "u", long), (7, "u", "y" * SEGMENT_BYTES)]
    path = fresh_dir(spark, "archives")
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    found = {r["page_id"]: tuple(r)[1:] for r in read_archives(spark, path).collect()}
    for i, _, text in rows:
        payload = (text or "").encode()
        assert found[i] == (len(payload), hashlib.sha1(payload).hexdigest(), *(("revisit", 2) if i == 1 else ("response", None)))


def test_chunks():
    payload = bytes(range(256)) * 100
    assert dechunked(chunked(payload)) == payload and dechunked(chunked(b"")) == b""
    with pytest.raises(ValueError):
        dechunked(b"5\r\nabc")
