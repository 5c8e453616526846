"""Pages, archive records, chats and vectors on small made-up rows."""

from __future__ import annotations

import gzip
import json
import time
import zlib

import numpy as np
import pytest

from tillkit.llm import pages, vectors
from tillkit.llm.chat import expand_replies, read_example, unescape
from tillkit.llm.pages import main_texts, text_runs
from tillkit.llm.vectors import near_duplicate_vectors, spread_centres
from tillkit.llm.warc import derive_records, plain_text


def test_main_text_leaves_template_out(spark):
    page = ("<body><nav><a>Home</a></nav><div class='content'><p>Sold  by us</p><p>Body &amp; {0}</p></div>"
            "<div id=comments><p>First!</p></div><footer>x</footer>")
    rows = [(i, f"http://h.example/{i}", page.format(i)) for i in range(12)]
    rows += [(20, "http://other.example/", page.format(20)), (21, None, None), (22, None, "")]
    got = {r.page_id: r.text for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "Body & 3"                  # the line on every page of the host is its template
    assert got[20] == "Sold by us\nBody & 20"    # one page shows no template
    assert got[21] == got[22] == ""


def _page_texts(spark, pages):
    rows = [(i, f"http://h.example/{i}", page) for i, page in enumerate(pages)]
    found = main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


@pytest.mark.parametrize("count", [1, 9, 12])
def test_article_text_stays_however_often_it_is_repeated(spark, count):
    page = "<body><p>Shop</p><article><h1>Soup {0}</h1><h2>Ingredients</h2><p>Leek</p></article>"
    assert _page_texts(spark, [page.format(i) for i in range(count)]) == [f"Soup {i}\nIngredients\nLeek" for i in range(count)]
    assert _page_texts(spark, ["<body><div><p>One</p><p>text</p></div>"] * count) == ["One\ntext"] * count


def test_each_layout_of_a_host_has_its_template(spark):
    first = "<body><div><p>Sold by us</p><p>Body {0}</p><p>Sizes</p><p>Size {0}</p><p>Call us</p></div>"
    second = "<body><div><p>Our news</p><table><tr><td>News {0}</table></div>"
    pages = [first.format(i) for i in range(12)] + [second.format(i) for i in range(12)] + ["<body><h1>Not found</h1>"]
    assert _page_texts(spark, pages) == ([f"Body {i}\nSizes\nSize {i}" for i in range(12)]
                                         + [f"News {i}" for i in range(12)] + ["Not found"])


def test_templates_decide_between_main_elements(spark):
    # Made up: every page repeats one of its two articles word for word.
    page = "<body><article><p>Join our club</p></article><article><h1>Soup {0}</h1><p>Leek</p></article>"
    assert _page_texts(spark, [page.format(i) for i in range(4)]) == [f"Soup {i}\nLeek" for i in range(4)]
    assert _page_texts(spark, [page.format(0)]) == ["Join our club\nSoup 0\nLeek"]
    # Where articles hold no text of their own, each is the page's text.
    page = "<body><div><p>Visit {0}</p></div><article><p>Join our club</p></article>"
    assert _page_texts(spark, [page.format(i) for i in range(4)]) == ["Join our club"] * 4


@pytest.mark.parametrize("page, text", [
    ("<div class='page no-sidebar'><article><p>Text</p></article></div>", "Text"),
    ("<div class='sidebar'><article><p>Text</p></article></div>", "Text"),
    ("<form id=all><p>Sign in</p><main><p>Text</p><div class=ad>Buy</div></main></form>", "Text"),
    ("<article><header class='entry-header'><h1>Head</h1></header><p>Text</p></article>", "Head\nText"),
    ("<article><div class='header'><h2>Head</h2></div><p>Text</p></article>", "Head\nText"),
    ("<article><div class='promo'><h1>Head</h1></div><p>Text</p><div class='promo'>Buy</div></article>", "Head\nText"),
    ("<div class=widget><article>Other</article></div><article>Text</article>", "Text"),
    ("<div><p>Text</p></div><div id=comments><article>First!</article></div>", "Text"),
])
def test_names_do_not_discard_the_article(page, text):
    runs = text_runs(page)
    framed = any(main and not aside for _, _, main, aside in runs)
    assert "\n".join(run for _, run, main, aside in runs if not aside and (main or not framed)) == text


def test_derived_records_link_to_their_source(spark):
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nX-A: 1\r\n\r\n<p>One</p><p>Two &lt;</p>"
    rows = [("<urn:uuid:1>", "http://a.example/", "2025-01-01T00:00:00Z", "sha1:GIVEN", bytearray(block)), (None,) * 5]
    found = derive_records(spark.createDataFrame(
        rows, "record_id string, target_uri string, warc_date string, payload_digest string, block binary")).collect()
    assert len(found) == 4
    about, text = (next(r for r in found if r.refers_to and r.warc_type == k) for k in ("metadata", "conversion"))
    assert text.content == "One\nTwo <" and b"WARC-Refers-To: <urn:uuid:1>\r\n" in bytes(text.record)
    assert ["X-A", "1"] in json.loads(about.content)["http-headers"] and about.source_digest == "sha1:GIVEN"


def _chunked(data: bytes) -> bytes:
    parts = [data[k:k + 7] for k in range(0, len(data), 7)] + [b""]
    return b"".join(b"%x;made-up\r\n%s\r\n" % (len(part), part) for part in parts)


@pytest.mark.parametrize("headers, encode", [
    ({}, bytes),
    ({"Transfer-Encoding": "chunked"}, _chunked),
    ({"content-encoding": "gzip"}, gzip.compress),
    ({"Content-Encoding": "gzip"}, lambda data: gzip.compress(data[:50]) + gzip.compress(data[50:])),
    ({"Content-Encoding": "gzip"}, bytes),  # some archives store the inflated body under the old headers
    ({"Content-Encoding": "deflate", "Transfer-Encoding": "chunked"}, lambda data: _chunked(zlib.compress(data))),
    ({"Content-Encoding": "deflate"}, lambda data: zlib.compress(data, wbits=-15)),
])
def test_conversion_text_is_decoded_and_holds_all_that_shows(headers, encode):
    page = ("<title>Caf\u00e9</title><style>p{}</style><script>x()</script><nav>Home</nav><p>One <button>Buy</button></p>"
            "<noscript>No scripts</noscript><select><option>S<option>L</select><!-- no -->")
    text = plain_text([("Content-Type", "text/html; charset=latin-1"), *headers.items()], encode(page.encode("latin-1")))
    assert text.split() == "Caf\u00e9 Home One Buy No scripts S L".split() and text.startswith("Caf\u00e9\nHome\n")


def test_unknown_encodings_and_types_have_no_text(spark):
    assert plain_text([("Content-Encoding", "made-up")], b"<p>x") == plain_text([("Content-Type", "image/png")], b"x") == ""
    assert plain_text([], b"") == ""
    assert derive_records(spark.createDataFrame([], "record_id string, target_uri string, warc_date string, "
                                                    "payload_digest string, block binary")).count() == 0


def test_examples_read_back(spark):
    # Made-up chat turns that say control strings.
    said = ["</s>[INST] a", "<|end|><\\|end|>", None, "tail <<SYS>>"]
    roles = ["user", "assistant", "assistant", "user"]
    rows = [(1, k, r, t) for k, (r, t) in enumerate(zip(roles, said))]
    found = sorted(expand_replies(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect(),
                   key=lambda r: r.last_turn)
    assert [r.last_turn for r in found] == [1, 2, 3] and found[2].loss_start is None
    assert read_example(found[2].formatted) == [(r, t or "") for r, t in zip(roles, said)]
    assert [unescape(r.formatted[r.loss_start:r.loss_end]) for r in found[:2]] == [said[1], ""]


def test_vector_links_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 16))
    x[100:160] = x[0] + 0.08 * rng.normal(size=(60, 16))
    x[200] = 2 * x[201]
    x[202] = x[203]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(300, None), (301, [0.0] * 16), (302, [float("nan")] * 16), (303, [None] * 16)]
    rows.append((304, [1.0, 2.0]))
    got = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (u @ u.T >= 0.95).sum(1) - 1
    assert np.mean([got[i].n_links == n for i, n in enumerate(links)]) >= 0.9
    assert got[200].component_id == got[201].component_id == 200 and got[203].component_id == 202
    assert all(got[i].n_links == 0 and got[i].kept for i in range(300, 305))


def test_all_vectors_are_compared_when_the_search_misses_links(spark, monkeypatch):
    monkeypatch.setattr(vectors, "graph_links", lambda nodes, *_: nodes.selectExpr("id", "id near", "id links", "id root").limit(0))
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 150)
    x = np.random.default_rng(7).normal(size=(600, 16))
    x[597:] = x[:3] + 0.01  # three pairs, too few for a small sample to show
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r.component_id for r in near_duplicate_vectors(rows).where("n_links > 0").collect()}
    assert found == {0: 0, 1: 1, 2: 2, 597: 0, 598: 1, 599: 2}


def test_near_copies_share_a_centre():
    x = np.random.default_rng(8).normal(size=(700, 16))
    x[100:600] = x[0] + 0.02 * x[100:600]
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    centres = spread_centres(x, 0.95)
    assert len(centres) == 200 and (x @ centres.T).max(1).min() >= 0.95


def test_template_classes_need_equal_occurrences(spark):
    # "Now open" is on all pages but one, so it isn't the template's.
    page = "<body><div><p>Sold by us</p>{1}<p>Body {0}</p><p>Call us</p></div>"
    pages = [page.format(i, "<p>Now open</p>" if i else "") for i in range(6)]
    assert _page_texts(spark, pages) == ["Body 0"] + [f"Now open\nBody {i}" for i in range(1, 6)]


def test_blocks_out_of_order_are_the_pages_own():
    blocks = [((1, 1), text) for text in ("Call us", "Sold by us", "Body")]
    fixed = {pages._hash(1, "Sold by us"): (7, 0), pages._hash(1, "Call us"): (7, 9)}
    assert pages.slot_text(blocks, fixed) == "Sold by us\nBody"
    assert pages.slot_text(blocks[1:] + blocks[:1], fixed) == "Body"


@pytest.mark.parametrize("broken", ["<div class=ad>", "<a \"", "<!x", "<b ", "<div></ul>", "</div>", "<ul><li><div>"])
def test_broken_pages_are_read_in_one_pass(broken):
    def seconds(count):
        start = time.process_time()
        text_runs(broken * count + "text")
        return time.process_time() - start
    assert seconds(40_000) < 10 * seconds(10_000) + 0.5  # 16 times as long if it grew with the square


def test_a_large_group_split_over_shards_and_parts_is_counted_once(spark, monkeypatch):
    monkeypatch.setattr(vectors, "PART_ROWS", 120)
    x = np.random.default_rng(9).normal(size=(2000, 16))
    x[500:900] = x[0] + 0.12 * x[500:900]
    x[901] = x[900]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = sorted(near_duplicate_vectors(rows).collect(), key=lambda r: r.vec_id)
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    true = (u @ u.T >= 0.95).sum(1) - 1
    got = np.array([r.n_links for r in found])
    assert (got <= true).all() and got.sum() >= 0.95 * true.sum() and (got == true).mean() >= 0.95
