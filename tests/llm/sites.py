"""Synthetic site templates with varied markup, for generating pages with known main text."""

import re
from random import Random

from tests.llm.corpora import generate_text

# Template syntax: {3-8} expands to 3 to 8 random words, and content in square brackets is repeated.
_HTML_FRAGMENTS = {
    "MENU": "<ul>[<li><a>{1-2}</a><li><a>{1-2}</a>]</ul>",
    "BAR": "[<a>{1-1}</a> <a>{1-1}</a> ]",
    "LINKS": "<h3>{1-3}</h3><ul>[<li><a>{3-8}</a>]</ul>",
    "FOOTER": "<footer>{5-20}</footer>",
    "STORY": "<h1>TITLE</h1>BODY",
}
SITE_TEMPLATES = {
    "glued names": """<div id=content><div id=topnav>MENU</div><div class=cookiebar>{10-30}</div>
        <div class=postbody>STORY</div><div class=commentlist>[<p>{10-60}]</div>
        <div class=sitefooter>{5-20}</div></div>""",
    "abbreviations": """<div id=hd>BAR</div><div id=bd><div class=txt>STORY</div>
        <div class=cmts>[<div class=cmt><p>{10-60}</div>]</div></div><div id=ft>{5-20}</div>""",
    "german names": """<div class=kopf>BAR</div><div class=inhalt>STORY</div>
        <div class=werbung>{8-25}</div><div class=kommentare>[<div>{1-2}<p>{8-50}</div>]</div>""",
    "aria": """<div role=navigation>MENU</div><div role=main>STORY
        <div aria-label=Comments>[<p>{10-60}]</div><div aria-hidden=true>{5-30}</div></div>""",
    "topics as classes": """<nav>MENU</nav><h1>TITLE</h1>
        <article class="post tag-social category-legal overflow-hidden">BODY</article>FOOTER""",
    "state as class": """<nav>MENU</nav><div class="layout has-sidebar"><div>STORY</div>
        <div class=sidebar>LINKS<p>{10-40}</div></div>FOOTER""",
    "headline in a header": """<nav>MENU</nav><div class=page-header><h1>TITLE</h1></div>
        <div class=article-body>BODY</div><div class=author-bio><p>{15-40}</div>FOOTER""",
    "site name as h1": """<div id=header><h1>{1-2}</h1></div><div id=nav>MENU</div>
        <div><h2>TITLE</h2>BODY</div><div id=sidebar><p>{40-90}<p>{40-90}</div>FOOTER""",
    "teasers": """<nav>MENU</nav><article>STORY</article><section><h2>{1-3}</h2>
        [<article><h3><a>{3-8}</a></h3><p>{8-25}</article>]</section>FOOTER""",
    "crowded main area": """<header>MENU</header><main><div>STORY</div><div>LINKS</div>
        <div id=disqus_thread>[<div><p>{10-60}</div>]</div></main>FOOTER""",
    "crowded article": """<article><header><h1>TITLE</h1></header><aside><p>{20-60}</aside>BODY
        <form><p>{10-30}</form>FOOTER<section class=comments>[<p>{30-120}]</section></article>""",
    "unnamed comments": """<div>MENU</div><div>STORY</div>
        <div><h3>{1-2}</h3>[<div><b>{1-2}</b><p>{8-50}</div>]</div><div>BAR</div>""",
    "paragraphs as divs": """<div class=menu>BAR</div><div class=text><h1>TITLE</h1>DIVS</div>
        <div class=bottom>{5-20}</div>""",
    "no containers": "<div>BAR</div>STORY<hr><div>&copy; {3-8} BAR</div>",
}


def generate_page(site: str, seed: int) -> tuple[str, list[str]]:
    """Generate a page from a site template and return its HTML and its article's text blocks."""
    rng = Random(seed)

    def random_text(min_words: int | str, max_words: int | str) -> str:
        return generate_text(
            rng.getrandbits(32), rng.randint(int(min_words), int(max_words))
        )

    title = random_text(3, 9)
    body = [random_text(4, 90) for _ in range(rng.randint(2, 9))]
    paragraphs, divs = (
        "".join(f"<{tag}>{text}</{tag}>" for text in body) for tag in ("p", "div")
    )
    fragments = _HTML_FRAGMENTS | {"TITLE": title, "BODY": paragraphs, "DIVS": divs}
    page = SITE_TEMPLATES[site]
    for placeholder, fragment in fragments.items():
        page = page.replace(placeholder, fragment)
    page = re.sub(r"\[(.*?)\]", lambda match: match[1] * rng.randint(2, 5), page)
    return re.sub(
        r"\{(\d+)-(\d+)\}", lambda match: random_text(*match.groups()), page
    ), [title, *body]
