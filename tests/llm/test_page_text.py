"""Main text of made-up pages, and of pages that hold none."""

from __future__ import annotations

from roadpulse.llm import page_text

from ..conftest import data_dir


def test_articles_without_what_surrounds_them(spark):
    pages = spark.read.parquet(data_dir("sf0.001") + "/pages.parquet")
    model = page_text.train(pages)
    html = (
        "<html><head><title>t</title><style>p {}</style></head><body><nav><a href='/'>Home</a><a href='/x'>News</a></nav><article><h1>Road &amp; rail</h1>"
        "<p>The bridge was  closed\non Monday for repairs to its deck, the city said.</p><p>Traffic is expected to return by the end of the week &#8211; at last.</p></article>"
        "<footer><p>Copyright</p></footer><script>var a = 1;</script></body></html>"
    )
    rows = [(1, html, "x"), (2, None, "x"), (3, "", "x"), (4, "<html><p></p><!-- a --></html>", "x"), (5, "<p", "x")]
    odd = spark.createDataFrame(rows, "page_id long, html string, text string")
    out = {r.page_id: r.text for r in page_text.main_text(odd, model).collect()}
    assert out[1] == (
        "Road & rail\n\nThe bridge was closed on Monday for repairs to its deck, the city said.\n\n"
        "Traffic is expected to return by the end of the week – at last."
    )
    assert [out[i] for i in (2, 3, 4, 5)] == [""] * 4
    assert page_text.main_text(odd.limit(0), model).count() == 0
    assert page_text.train(pages.limit(0)) is None
