import html as references
import re
import time

import pytest

from loanlens.llm import jobs, main_text
from loanlens.llm.main_text import extract_main_text

# All pages here are made up for the tests.
STORY = "The river rose in the night and the lower fields were under water by dawn."
LONGER = "Neighbours carried what they could to the school on the hill, and waited there for the boats. " * 3


def page(body: str) -> str:
    return f"<!DOCTYPE html><html><head><title>Site</title><style>p{{}}</style></head><body>{body}</body></html>"


@pytest.mark.parametrize("body, expected", [
    (f"<nav><a href=/>Home</a></nav><article><h1>Flood</h1><p>{STORY}</p></article><footer>Imprint</footer>",
     f"Flood {STORY}"),
    (f"<div id=wrap><div class='site-header'>Daily</div><div class=post><h1>Flood</h1><div class=text><p>{STORY}<p>{LONGER}"
     f"</div></div><div class='sidebar'>{LONGER}</div><div id=comments><p>{LONGER}</p></div></div>",
     f"Flood {STORY} {LONGER.strip()}"),
    (f"<main><div class=cookie-notice>We use cookies</div><p>{STORY}</p><form><p>{LONGER}</p></form></main>", STORY),
    (f"<article><p>A&amp;B&nbsp;&lt;C&gt; &#8364;5</p><script>if (a<b) document.write('</p><p>x')</script>"
     f"<p>so<b>me</b>\n\t words<br>end</p><!-- <p>off</p> --></article>", "A&B <C> €5 some words end"),
    (f"<div class=no-sidebar><p>{STORY} <span class=ad>Buy now</span>It fell again.</p></div>", f"{STORY} It fell again."),
    (f"<article><div class=ad><div>Buy</div> now</div><p>{STORY}</p><p class=promo>Offer<p>{LONGER}</article>",
     f"{STORY} {LONGER.strip()}"),
    ("", ""), ("<nav>Menu</nav>", ""), ("plain words", "plain words"),
    (f"<article><p>{STORY}</p><p title='a > b'>End<!-- cut off", f"{STORY} End"),
])
def test_single_pages(body, expected):
    assert main_text.main_text(page(body), []) == expected


def test_pages_of_a_host_agree(spark):
    """A page with more text in its list of offers than in its story follows the other pages of its host."""
    def shop(story, offers):
        return page(f"<div class=c1><p>{story}</p></div><div class='offers'><p>{offers}</p></div>")

    rows = [(n, f"https://Shop.example/{n}", shop(LONGER, "Tea, bread."), "x") for n in range(6)]
    rows += [(10, "http://shop.example:80/odd", shop(STORY, LONGER), "x"), (11, "http://other.example/", shop(STORY, LONGER), "x"),
             (12, None, shop(STORY, LONGER), "x"), (13, "http://shop.example/", None, "x"), (14, "shop", "", "x"),
             (15, "http://shop.example/flat", page(f"<p>{STORY}</p>"), "x"), (None, "https://shop.example/0", shop(STORY, ""), "x")]
    rows += [rows[0]]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, text string").repartition(3)
    found = extract_main_text(frame).collect()
    assert len(found) == len(rows)
    texts = {row.page_id: row.text for row in found}
    assert texts[0] == LONGER.strip() and texts[10] == STORY and texts[15] == STORY and texts[None] == STORY
    assert texts[11] == texts[12] == LONGER.strip()
    assert texts[13] == texts[14] == ""
    assert extract_main_text(frame.limit(0)).count() == 0


def test_pages_table(spark, sf001):
    pages = {row.page_id: row.html for row in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    found = jobs.page_texts(spark, sf001).collect()
    assert len(found) == len(pages)
    for row in found:
        article = re.search(r"<article>(.*)</article>", pages[row.page_id], re.DOTALL)[1]
        plain = references.unescape(re.sub(r"</?b>", "", re.sub(r"</?(?:p|br|h1)>", " ", article)))
        assert row.text == " ".join(plain.split()) and row.n_chars == len(row.text)


@pytest.mark.parametrize("piece", ["<div>", "<p>", "<a \"", "<!--", "<script>", "<div class='", "&", "</p>", "<b><div class=x>"])
def test_broken_markup_takes_linear_time(piece):
    started = time.monotonic()
    main_text.main_text(piece * 50_000 + STORY, [])
    assert time.monotonic() - started < 20
