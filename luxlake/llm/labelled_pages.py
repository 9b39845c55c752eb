"""Labelled web pages for training the main-text extractor.

Pages are composed from templates of page parts as they are common on the web. Every part says whether
its text belongs to the article. Words are made up, so that only structure and shape can be learned.
"""

from __future__ import annotations

import random

#: Parts around an article: ``{s}`` is a short phrase, ``{t}`` a sentence or more.
AROUND = (
    '<nav><ul><li><a href="/a">{s}</a></li><li><a href="/b">{s}</a></li><li><a href="/c">{s}</a></li></ul></nav>',
    '<div class="menu"><a href="/a">{s}</a> <a href="/b">{s}</a> <a href="/c">{s}</a></div>',
    '<ul id="main-nav"><li><a href="/a">{s}</a></li><li><a href="/b">{s}</a></li></ul>',
    '<header><div class="logo">{s}</div><p>{s}</p></header>',
    '<div id="header"><h1><a href="/">{s}</a></h1><p>{t}</p></div>',
    '<div class="breadcrumbs"><a href="/">{s}</a> / <a href="/x">{s}</a> / {s}</div>',
    '<div class="ad">{t}</div>',
    '<div class="advertisement"><p>{t}</p><a href="/buy">{s}</a></div>',
    '<section class="sponsored promo"><h3>{s}</h3><p>{t}</p></section>',
    '<aside><h3>{s}</h3><p>{t}</p><ul><li><a href="/r">{s}</a></li></ul></aside>',
    '<div class="sidebar widget"><h4>{s}</h4><p>{t}</p></div>',
    '<div class="related"><h3>{s}</h3><a href="/r">{s}</a><a href="/q">{s}</a></div>',
    '<div class="cookie-notice"><p>{t}</p><button>{s}</button></div>',
    '<div id="consent" role="dialog">{t}<button>{s}</button></div>',
    '<div class="notice">{t}</div>',
    '<form action="/s"><label>{s}</label><input name="q"><button>{s}</button><p>{t}</p></form>',
    '<div class="newsletter"><h3>{s}</h3><p>{t}</p></div>',
    '<div class="share">{s} <a href="/f">{s}</a></div>',
    '<section id="comments"><h2>{s}</h2><div class="comment"><p>{t}</p></div><div class="comment"><p>{t}</p></div></section>',
    '<div class="comment-list"><ul><li>{t}</li><li>{t}</li></ul></div>',
    '<ol class="replies"><li><p>{t}</p></li></ol>',
    '<footer>&copy; {s} &middot; {t}</footer>',
    '<div id="footer"><p>{t}</p><a href="/i">{s}</a></div>',
)
#: Containers of an article.
CONTAINERS = (
    ("<article>", "</article>"), ("<main>", "</main>"), ('<main><article class="post">', "</article></main>"),
    ('<div class="content">', "</div>"), ('<div id="article-body">', "</div>"), ('<div class="entry-content">', "</div>"),
    ("<div>", "</div>"), ("<section>", "</section>"), ("", ""),
)
#: Parts of an article.
INSIDE = (
    "<h1>{s}</h1>", "<header><h1>{s}</h1></header>", "<h2>{s}</h2>", "<p>{t}</p>", "<p>{t}</p>", "<p>{t}</p>", "<p>{t}{t}</p>", "<p>{t}{t}{t}",
    "<p>{s}</p>", "<ul><li>{t}</li><li>{s}</li></ul>", "<blockquote>{t}</blockquote>", '<p>{t}<a href="/x">{s}</a> {t}</p>',
    "<pre>{t}</pre>", "<table><tr><td>{s}</td><td>{s}</td></tr></table>", "<figure><figcaption>{s}</figcaption></figure>", "<div>{t}</div>",
)


def labelled_pages(n: int = 500, seed: int = 7) -> list[list[tuple[str, bool]]]:
    """``n`` pages, each a list of ``(markup, belongs to the article)``; the markup joined is the page."""
    rng = random.Random(seed)

    def words(least: int, most: int) -> str:
        return " ".join("".join(rng.choice("aeiourstnlmdk") for _ in range(rng.randint(2, 9))) for _ in range(rng.randint(least, most)))

    def filled(part: str) -> str:
        while "{s}" in part:
            part = part.replace("{s}", words(1, 6).capitalize(), 1)
        while "{t}" in part:
            part = part.replace("{t}", words(3, 40).capitalize() + ". ", 1)
        return part

    pages = []
    for _ in range(n):
        before, after = rng.sample(AROUND, rng.randint(0, 4)), rng.sample(AROUND, rng.randint(0, 4))
        start, end = rng.choice(CONTAINERS)
        body = [(filled(INSIDE[rng.randrange(2)]), True)] * rng.randint(0, 1) + [(filled(rng.choice(INSIDE[2:])), True) for _ in range(rng.randint(1, 10))]
        if rng.random() < 0.4:  # something foreign within the article
            body.insert(rng.randint(0, len(body)), (filled(rng.choice(AROUND[6:])), False))
        pages.append([("<html><body>", False), *((filled(p), False) for p in before), (start, True), *body, (end, True),
                      *((filled(p), False) for p in after), ("</body></html>", False)])
    return pages
