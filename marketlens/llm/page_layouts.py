"""Made-up web pages whose main text is known, to learn from."""

from __future__ import annotations

import numpy as np

# Words that sites use in class names and ids, by the part of the page.
NAMES = {
    "article": "article post entry story content body text main hentry single news blog prose",
    "menu": "nav menu navigation navbar topnav links breadcrumb breadcrumbs pagination pager tabs",
    "header": "header masthead top topbar branding logo banner hero",
    "footer": "footer foot bottom colophon copyright legal imprint",
    "sidebar": "sidebar aside side widget rail secondary complementary",
    "notice": "notice cookie cookies consent gdpr alert message popup modal overlay warning disclaimer",
    "advert": "ad ads advert advertisement advertising sponsor sponsored promo promotion banner adsense",
    "form": "form subscribe newsletter signup login search register contact",
    "related": "related recommended more popular trending teaser teasers readmore share sharing social",
    "comments": "comments comment respond replies reply discussion disqus thread feedback",
    "neutral": "page wrap wrapper container inner outer row col grid site layout section box block clearfix group",
}
TAGS = {
    "article": ("article", "main", "section", "div", "div", "div"),
    "menu": ("nav", "nav", "div", "ul"),
    "header": ("header", "div"),
    "footer": ("footer", "footer", "div"),
    "sidebar": ("aside", "aside", "div"),
    "form": ("form", "div"),
    "comments": ("section", "div", "aside"),
}


class Layouts:
    """Random pages filled with the given words; each element says in ``data-main`` whether it is main text."""

    def __init__(self, words: list[str], seed: int = 11):
        self.rng = np.random.default_rng(seed)
        self.words = np.array(words or ["word"], dtype=object)

    def chance(self, p: float) -> bool:
        return self.rng.random() < p

    def text(self, n: int, stops: bool = True) -> str:
        words = " ".join(self.rng.choice(self.words, max(1, n)))
        return words[:1].upper() + words[1:] + ("." if stops else "")

    def prose(self, median: float) -> str:
        """Sentences, as many words as a skewed distribution gives; some linked or in bold."""
        left, parts = int(self.rng.lognormal(np.log(median), 1.1)) + 1, []
        while left > 0:
            n = min(left, int(self.rng.integers(3, 25)))
            text = self.text(n)
            parts.append(f'<a href="#">{text}</a>' if self.chance(0.04) else f"<b>{text}</b>" if self.chance(0.04) else text)
            left -= n
        return " ".join(parts)

    def part(self, kind: str, inner: str, main: int | None = None) -> str:
        """An element of that kind, often but not always named after it."""
        rng = self.rng
        names = [rng.choice(NAMES[kind].split())] if self.chance(0.7) else []
        names += [rng.choice(NAMES["neutral"].split())] if self.chance(0.3) else []
        names += [f"x{rng.integers(1000)}"] if self.chance(0.1) else []
        tag = rng.choice(TAGS.get(kind, ("div",)))
        named = f' {rng.choice(["class", "class", "id"])}="{"-".join(names)}"' if names else ""
        truth = "" if main is None else f' data-main="{main}"'
        return f"<{tag}{named}{truth}>{inner}</{tag}>"

    def links(self, most: int) -> str:
        items = [f'<a href="#">{self.text(self.rng.integers(1, 6), False)}</a>' for _ in range(self.rng.integers(2, most))]
        return "<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>" if self.chance(0.7) else " ".join(items)

    def furniture(self, kind: str) -> str:
        rng = self.rng
        few = lambda: "".join(f"<p>{self.prose(12)}</p>" for _ in range(rng.integers(1, 4))) if self.chance(0.5) else self.prose(12)
        if kind == "menu":
            inner = self.links(12)
        elif kind == "form":
            inner = f"{few()}<label>{self.text(2, False)}</label><input type=text><button>{self.text(1, False)}</button>"
        elif kind in ("sidebar", "related"):
            inner = f"<h3>{self.text(2, False)}</h3>" + (self.links(8) if self.chance(0.7) else few())
        elif kind == "comments":
            said = [f"<b>{self.text(1, False)}</b> {rng.integers(1, 60)} min<p>{self.prose(15)}</p>" for _ in range(rng.integers(1, 7))]
            inner = f"<h3>{self.text(2, False)}</h3>" + "".join(self.part("comments", s) for s in said)
        elif kind == "header":
            inner = f"<div>{self.text(2, False)}</div>" + (self.links(8) if self.chance(0.5) else "")
        else:
            inner = few() + (self.links(5) if self.chance(0.3) else "")
        return self.part(kind, inner, 0)

    def article(self) -> str:
        rng, inner = self.rng, []
        if self.chance(0.8):
            inner.append(f"<h1>{self.text(rng.integers(2, 14), False)}</h1>")
        for _ in range(max(1, int(rng.lognormal(1.3, 0.9)))):
            draw = rng.random()
            if draw < 0.08:
                inner.append(f"<h2>{self.text(rng.integers(1, 8), False)}</h2>")
            elif draw < 0.14:
                items = "".join(f"<li>{self.prose(8)}</li>" for _ in range(rng.integers(2, 7)))
                inner.append(f"<ul>{items}</ul>")
            elif draw < 0.17:
                inner.append(f"<blockquote><p>{self.prose(20)}</p></blockquote>")
            elif draw < 0.2:
                cells = "".join(f"<tr><td>{self.text(2, False)}</td><td>{rng.integers(999)}</td></tr>" for _ in range(rng.integers(2, 6)))
                inner.append(f"<table>{cells}</table>")
            elif draw < 0.24:
                inner.append(self.furniture(rng.choice(["advert", "related", "form", "notice"])))
            else:
                inner.append(f"<p>{self.prose(30) if self.chance(0.8) else self.text(rng.integers(1, 4))}</p>")
        if self.chance(0.3):
            inner.append(self.furniture(rng.choice(["comments", "related"])))
        text = "".join(inner)
        return self.part("article", self.part("neutral", text) if self.chance(0.2) else text, 1)

    def page(self) -> str:
        rng = self.rng
        kinds = ["header", "menu", "advert", "notice", "sidebar", "form"]
        before = [self.furniture(k) for k in kinds if self.chance(0.35)]
        kinds = ["sidebar", "related", "comments", "advert", "form", "menu"]
        after = [self.furniture(k) for k in kinds if self.chance(0.3)] + [self.furniture("footer")] * self.chance(0.85)
        rng.shuffle(before)
        page = "".join([*before, self.article(), *after])
        for _ in range(rng.integers(0, 3)):
            page = self.part("neutral", page)
        return f"<html><body>{page}</body></html>"
