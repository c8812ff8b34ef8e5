"""Labelled web pages for training: made from building blocks whose role on a page is known.

The words are drawn at random, so a model can't learn them. What it can learn is markup, names of
classes, lengths, links and punctuation.
"""

from __future__ import annotations

import random

#: Wrappers around an article.
ARTICLE = ["<article>{}</article>", "<main>{}</main>", "<main><article>{}</article></main>", '<div id="content">{}</div>',
           '<div class="post-body entry">{}</div>', '<div class="article-content">{}</div>', '<section class="story text">{}</section>',
           '<div class="main"><div>{}</div></div>', "<div>{}</div>", '<article class="post"><div>{}</div></article>']
#: Parts of an article; L stands for a long text, M for a sentence, S for a few words.
CONTENT = ["<p>L</p>", "<p>L</p>", "<p>L</p>", "<p>M</p>", "<p>S</p>", "<p><b>M<br><p>L</p>", "<h2>S</h2>", "<h3>M</h3>", "<ul><li>M</li><li>S</li><li>M</li></ul>",
           "<blockquote><p>M</p></blockquote>", "<pre>M</pre>", "<p>M <a href='/x'>S</a> M</p>", "<table><tr><td>S</td><td>M</td></tr></table>",
           "<div>L</div>", "<figure><img src='x'><figcaption>M</figcaption></figure>"]
#: Parts that stand before or after the article, or next to it.
AROUND = ['<nav><ul><li><a href="/a">S</a></li><li><a href="/b">S</a></li><li><a href="/c">S</a></li></ul></nav>',
          '<div class="menu"><a href="/">S</a><a href="/b">S</a></div>', '<header><div class="logo">S</div><p>M</p></header>',
          '<div id="header"><h2>S</h2></div>', '<div class="ad">M</div>', '<div class="ad">L</div>', '<div class="advert banner"><p>M</p></div>',
          '<aside><h3>S</h3><p>M</p></aside>', '<div class="sidebar"><h3>S</h3><ul><li><a href="/a">M</a></li></ul><p>L</p></div>',
          '<div class="cookie-notice"><p>L</p><button>S</button></div>', '<div class="notice consent">M</div>', '<div role="alert" class="alert">M</div>',
          '<form><label>S</label><input name="q"><button>S</button></form>', '<div class="newsletter subscribe"><p>M</p><form><button>S</button></form></div>',
          '<div class="breadcrumb"><a href="/">S</a> &gt; <a href="/b">S</a></div>']
#: Parts that also stand inside an article without belonging to its text.
WITHIN = ['<div class="ad">M</div>', '<div class="share social"><a href="/s">S</a></div>', '<aside class="related"><p>M</p></aside>',
          '<div class="sponsored promo"><p>L</p></div>', '<div class="related"><h3>S</h3><ul><li><a href="/r">M</a></li></ul></div>',
          '<form class="signup"><p>M</p><button>S</button></form>', '<nav class="toc"><a href="#a">S</a></nav>']
#: Parts that stand below an article.
BELOW = ['<section class="comments"><h3>S</h3><p>L</p><p>M</p></section>', '<div id="comments"><ol><li class="comment"><p>L</p></li><li class="comment"><p>M</p></li></ol></div>',
         '<div class="comment-list"><div class="comment"><b>S</b><p>L</p></div></div>', '<footer>&copy; S &middot; M</footer>', "<footer><p>M</p><a href='/i'>S</a></footer>",
         '<div class="footer"><p>&copy; M</p></div>', '<div id="footer"><ul><li><a href="/i">S</a></li></ul></div>']


def _fill(part: str, rng: random.Random) -> tuple[str, list[str]]:
    """The part with random words for its placeholders, and those texts."""
    out, texts = [], []
    inside_tag = False
    for k, char in enumerate(part):
        inside_tag = char == "<" or inside_tag and char != ">"
        alone = not (part[k - 1:k].isalpha() or part[k + 1:k + 2].isalpha())
        if char in "LMS" and alone and not inside_tag:
            count = {"L": rng.randrange(25, 200), "M": rng.randrange(5, 25), "S": rng.randrange(1, 5)}[char]
            text = " ".join("".join(rng.choices("abdeghilmnorstuäé", k=rng.randrange(2, 10))) for _ in range(count))
            text = text.capitalize() + ("." if char != "S" or rng.random() < 0.2 else "")
            texts.append(text)
            out.append(text)
        else:
            out.append(char)
    return "".join(out), texts


def labelled_pages(count: int, seed: int = 0) -> list[tuple[str, set[str]]]:
    """Pages and, for each, the texts that belong to its article."""
    rng = random.Random(seed)
    pages = []
    for _ in range(count):
        main: set[str] = set()
        inside = []
        for part in ["<h1>S</h1>" if rng.random() < 0.5 else "<h1>M</h1>", *rng.choices(CONTENT, k=rng.randrange(1, 12))]:
            html, texts = _fill(part, rng)
            main.update(texts)
            inside.append(html)
            if rng.random() < 0.1:
                inside.append(_fill(rng.choice(WITHIN), rng)[0])
        before = [_fill(part, rng)[0] for part in rng.sample(AROUND, rng.randrange(0, 4))]
        after = [_fill(part, rng)[0] for part in [*rng.sample(AROUND, rng.randrange(0, 2)), *rng.sample(BELOW, rng.randrange(0, 3))]]
        pages.append((f"<html><body>{''.join(before)}{rng.choice(ARTICLE).format(''.join(inside))}{''.join(after)}</body></html>", main))
    return pages
