import random

import pytest

from wordmill.llm.html_text import extract_text, main_text

# A page made up for the test.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body><!-- ad -->
<header><a href="/">Site</a></header><nav><ul><li><a href="/x">One</a></li></ul></nav><div class="ad">Buy this, now. Really, it is good.</div>
<div class="cookie-notice">We use cookies, as ever.</div>
<article class="post"><h1>A &amp; B</h1><p><b>First   line<br>goes on.<p>Second, <a href="y">linked</a> line.</p><ul><li>Item one<li>Item&nbsp;two</ul>
<section id="comments"><p>Nice read, thanks!</p></section></article><aside><p>Aside, with a sentence. And another one.</p></aside>
<form><p>Name, please:</p><input></form><footer>&copy; site</footer></body></html>"""


def test_article_without_furniture():
    assert main_text(PAGE) == "A & B\n\nFirst line goes on.\n\nSecond, linked line.\n\nItem one\n\nItem two"


def test_article_in_plain_containers():
    page = "<body><div><div>Home</div><div>" + "".join(f"<p>Sentence {i}, of the text.</p>" for i in range(9)) + "</div><div>Contact</div></div></body>"
    assert main_text(page) == "\n\n".join(f"Sentence {i}, of the text." for i in range(9))


def prose(n: int, word: str = "tree") -> str:
    return "".join(f"<p>The {word} number {i} stood there, as before.</p>" for i in range(n))


def plain(html: str) -> str:
    return html[3:-4].replace("</p><p>", "\n\n")


def test_uneven_sections_are_both_kept():
    for names in (("", ""), (" class='lead'", " class='rest'")):
        page = f"<body><div>Home</div><main><section{names[0]}>{prose(7)}</section><section{names[1]}>{prose(3, 'bush')}</section></main></body>"
        assert main_text(page) == plain(prose(7) + prose(3, "bush"))


def test_heading_beside_the_text():
    assert main_text(f"<body><div>Home</div><h1>On trees</h1><div>{prose(5)}</div><div>Contact</div></body>") == "On trees\n\n" + plain(prose(5))


def test_linked_paragraph_and_its_neighbours():
    page = f"<article>{prose(4)}<blockquote><a href='x'>A whole paragraph that is one long link to another place</a></blockquote><blockquote>Plain words</blockquote></article>"
    assert main_text(page) == plain(prose(4)) + "\n\nA whole paragraph that is one long link to another place\n\nPlain words"


def test_menu_inside_an_article():
    menu = "<ul>" + "".join(f"<li><a href='{i}'>Part {i}</a></li>" for i in range(5)) + "</ul>"
    assert main_text(f"<article>{menu}{prose(4)}</article>") == plain(prose(4))


@pytest.mark.parametrize("name, kept", [("share-holder-report", True), ("adaptation", True), ("responses", False), ("commentList", False), ("share-buttons", False), ("cookie-notice", False), ("ad-slot-2", False)])
def test_names_of_containers(name, kept):
    page = f"<body><main>{prose(4)}<div class='{name}'>{prose(2, 'bush')}</div></main></body>"
    assert main_text(page) == plain(prose(4) + (prose(2, "bush") if kept else ""))


def test_invented_sites():
    """Pages put together from random parts give back exactly the article that went in."""
    rng = random.Random(4)
    for _ in range(200):
        blocks = [" ".join(rng.choices(["oak", "elm,", "ash.", "fir", "box &amp; yew"], k=rng.randint(1, 60))) for _ in range(rng.randint(3, 12))]
        body = "".join(f"<{t}>{b}</{t}>" for b, t in zip(blocks, ["h1", *rng.choices(["p", "li", "blockquote", "h2"], k=12)]))
        before = rng.sample(["<nav><a href='/'>Home</a></nav>", "<div class='banner'>Buy, buy.</div>", "<header>Site</header>", "<form>Name: <input></form>"], 2)
        after = rng.sample(["<footer>Imprint</footer>", f"<section id='comments'>{prose(9)}</section>", "<aside>See, too.</aside>", "<script>'</p>'</script>"], 2)
        tag = rng.choice(["article", "main", "article class='sidebar-left'"])
        assert main_text(f"<body>{''.join(before)}<{tag}>{body}</{tag.split()[0]}>{''.join(after)}</body>") == "\n\n".join(blocks).replace("&amp;", "&")


def test_odd_rows(spark):
    rows = [(1, None, "u"), (1, "", "u"), (2, "plain &lt;text&gt;", None), (3, "<p>a < b</p>", "u"), (4, "<div><nav>x</nav></div>", "u"), (5, "<p>" + "word, " * 50_000, "u"), (6, "<!-- open", "u")]
    got = extract_text(spark.createDataFrame(rows, "page_id long, html string, text string")).collect()
    assert [r.text for r in got][:5] == ["", "", "plain <text>", "a < b", ""]
    assert got[5].n_chars == 6 * 50_000 - 1 and got[6].text == ""
    assert extract_text(spark.createDataFrame([], "page_id long, html string")).count() == 0
