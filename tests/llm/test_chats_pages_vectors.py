"""Chat formatting, page text and vector search over small made-up rows."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from retailmart.llm import format_chat, nearest_vectors, site_text


def test_chats_read_back(spark):
    # Made up: texts that imitate the template and its escapes.
    turns = [
        (1, 0, "user", "<assistant>hi</>\n"), (1, 1, "assistant", "a \\b < \\l"), (1, 2, "user", None),
        (1, 3, "assistant", "é"), (2, 0, None, "only"), (3, 0, "assistant", ""), (3, 0, "assistant", ""),
        (None, 0, "user", "hi"), (None, 1, "assistant", "there"),
    ]
    formatted = format_chat.format_conversations(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(3)
    )
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    digest = format_chat.chat_digest(formatted, format_chat.expand_examples(formatted)).collect()
    assert len(digest) == 4
    for r in digest:
        own = [(role or "", text or "") for c, _, role, text in turns if c == r.conv_id]
        loss = "".join(text for role, text in own if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(own), sha("".join(f"{a}\n{b}\n" for a, b in own)))
        assert (r.loss_chars, r.loss_sha256) == (len(loss), sha(loss))
    examples = {(r.conv_id, r.turn): r for r in format_chat.expand_examples(formatted).collect()}
    for (conv, turn), e in examples.items():  # written out anew, turn by turn
        quote = lambda s: (s or "").replace("\\", "\\b").replace("<", "\\l")
        before = [t for t in turns if t[0] == conv and t[1] < turn]
        if conv != 3:  # its two replies have one number
            assert e.context == "".join(f"<{quote(r)}>{quote(t)}</>\n" for _, _, r, t in before) + "<assistant>"
            assert [e.reply] == [quote(t) for c, n, _, t in turns if (c, n) == (conv, turn)]
    assert set(examples) == {(1, 1), (1, 3), (3, 0), (None, 1)}
    assert format_chat.format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_page_text(spark):
    page = ("<html><head><title>T</title></head><body><nav><li>Home</nav><article class=x><h1>A &amp; B</h1><p>one<br>two"
            "<p><b>three  <i>3</i></article><div id=comments><p>me too</div><script>'<p>no</p>'</script></body>")
    # A site without declared parts: the same line on every page, and one that differs.
    plain = [(i, "http://s.test/" + str(i), f"<body><div class=k>Buy now</div><div class=t>Story {i} {i * 7}</div>") for i in range(40)]
    rows = [(100, "http://a.test/", page), (101, None, None), (102, "x", ""), *plain]
    got = {r.page_id: r for r in site_text.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    ).collect()}
    assert got[100].text == "A & B\none two\nthree 3" and got[100].n_chars == len(got[100].text)
    assert got[101].text == got[102].text == ""
    assert got[7].text == "Story 7 49"


@pytest.mark.parametrize("wrapper", [
    "<form id=form1>{}</form>", "<div class=no-sidebar>{}</div>", "<div class='page content-sidebar'>{}</div>",
    "<form><div class=has-banner>{}</div></form>", "<main><h2>News</h2><div class=has-banner>{}</div></main>",
])
def test_article_in_a_wrapper_of_the_page(wrapper):
    page = ("<nav>Home</nav><article><p>The whole story</p><form>Vote</form></article><div id=comments><article>A comment that is "
            "longer than the story</article></div><aside><article>Another story</article></aside><footer>Imprint</footer>")
    text = site_text.main_text(f"<body>{wrapper.format(page)}</body>")
    assert text.removeprefix("News\n") == "The whole story"


def test_article_in_furniture_is_no_main_text():
    teaser = "<div class=related-posts><article>Another story</article></div>"
    assert site_text.main_text(f"<body><div>The whole story of today</div>{teaser}</body>") == "The whole story of today"
    assert site_text.main_text(f"<body><article>Story</article>{teaser}</body>") == "Story"


def test_header_of_an_article_is_kept():
    page = "<header>Site</header><article><header class=entry-header><h1>Title</h1><p>Introduction</header><p>Story</article>"
    assert site_text.main_text(f"<body>{page}</body>") == "Title\nIntroduction\nStory"


def _texts(spark, pages):
    rows = [(i, f"http://s.test/{i}", html) for i, html in enumerate(pages)]
    got = site_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)).collect()
    return [r.text for r in sorted(got)]


@pytest.mark.parametrize("tag", ["main", "article"])
def test_repeated_notice_in_an_article_is_cut(spark, tag):
    pages = [f"<body><{tag}>Call us<div class=k>Buy now</div><div class=t>Story {i} {i * 7}</div></{tag}>" for i in range(40)]
    assert _texts(spark, pages) == [f"Story {i} {i * 7}" for i in range(40)]
    assert _texts(spark, pages[:1] * 40) == ["Call us\nBuy now\nStory 0 0"] * 40  # copies do not show what is furniture


@pytest.mark.parametrize("byline", ["<p>By Jane Doe</p>", "<div class='byline vcard'>By Jane Doe</div>", "<header><p>By Jane Doe</p><h1>{}</h1></header>"])
@pytest.mark.parametrize("n", [4, 40])
def test_repeated_byline_stays_on_sites_of_any_size(spark, byline, n):
    # Made up: one author's articles, each with the same line about them.
    story = "<div class=t><p>Story {} of the day</p><ul><li>Point {}</li></ul></div>"
    pages = [f"<body><nav>Home</nav><article>{(byline + story).replace('{}', str(i * 7))}</article></body>" for i in range(n)]
    for i, text in enumerate(_texts(spark, pages)):
        assert text.split("\n")[0] == "By Jane Doe" and text.endswith(f"Story {i * 7} of the day\nPoint {i * 7}")


def test_repeated_advert_without_a_telling_name_is_cut(spark):
    advert = "<div class=k7><h4>Great shoes</h4><p>Buy them <a href=x>here</a></p></div>"
    pages = [f"<article><p>By Jane Doe</p><p>Story {i}</p>{advert}<p>The end</p></article>" for i in range(40)]
    assert _texts(spark, pages) == [f"By Jane Doe\nStory {i}\nThe end" for i in range(40)]


def test_pages_with_their_number_in_marks_share_nodes(spark):
    pages = [f"<body class='postid-{i} about-{'ab'[i % 2] * (i + 1)}'><div id=post-{i}><div class=k>Buy now</div><div class=t>Story {i}</div></div>"
             for i in range(40)]
    assert _texts(spark, pages) == [f"Story {i}" for i in range(40)]


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(20, 16))
    x = (centres[rng.integers(0, 20, 1500)] + 0.4 * rng.normal(size=(1500, 16))).astype(np.float32)
    x[900:1100] = x[900]  # copies: ties go to smaller ids
    odd = [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [None] * 16)]
    df = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(x)), *odd], "vec_id long, embedding array<float>")
    rows = nearest_vectors.nearest(df, F.col("vec_id") % 20 == 0, k=10, parts=8, block_rows=200).collect()
    found = {}
    for r in sorted(rows):
        found.setdefault(r.query_id, []).append(r.vec_id)
    x = x.astype(float)
    met = 0
    for q in range(0, 1500, 20):
        near = (x * x[q]).sum(axis=1)
        near[q] = -np.inf
        met += len(set(found[q]) & set(np.lexsort((np.arange(1500), -near))[:10].tolist()))
    assert set(found) == set(range(0, 1500, 20)) and met >= 0.9 * 10 * 75
    few = nearest_vectors.nearest(df.limit(3), F.lit(True), k=10)
    assert few.count() == 6
