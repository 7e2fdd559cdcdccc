"""Synthetic seed training data for users who have no labelled pages of their own.

Pages combine common layouts with four markup styles: semantic elements, descriptive class names,
generic containers, and no containers. The classifier learns only structural features, so every
word is a numbered placeholder.
"""

from __future__ import annotations

import random
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Maps each page section to its semantic HTML element, if any, and a typical class name.
_PAGE_SECTIONS = {
    "header": ("header", "site-header"),
    "menu": ("nav", "menu"),
    "notice": (None, "cookie-notice"),
    "advert": (None, "advert"),
    "sidebar": ("aside", "sidebar"),
    "form": ("form", "newsletter"),
    "comments": (None, "comments"),
    "footer": ("footer", "site-footer"),
    "article": ("article", "post"),
    "main": ("main", "content"),
}
_STYLES = ("semantic", "named", "anonymous", "flat")


def generate_seed_pages(spark: SparkSession, size: int = 800) -> DataFrame:
    """Deterministically generate `size` pages with `html` and `main_text` columns."""
    pages = [_PageGenerator(seed).build() for seed in range(size)]
    return spark.createDataFrame(
        pa.table(list(zip(*pages)), names=["html", "main_text"])
    )


class _PageGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.style = _STYLES[seed % len(_STYLES)]
        self.serials, self.kept = count(), []

    def build(self) -> tuple[str, str]:
        if self.chance(0.1):
            return self.article(), "\n".join(self.kept)
        top = self.some(self.notice, self.header, self.menu, self.advert)
        body = self.article() + self.some(self.form, self.comments)
        if self.chance(0.3):
            body = self.part("main", body)
        columns = [body, self.some(self.sidebar)]
        self.random.shuffle(columns)
        bottom = self.some(self.advert, self.footer)
        return f"<html><body>{top}{''.join(columns)}{bottom}</body></html>", "\n".join(
            self.kept
        )

    def article(self) -> str:
        title = self.content("h1", 1, 14) if self.chance(0.75) else ""
        if self.style == "flat" or self.chance(0.6):
            return self.part("article", title + self.section())
        if self.style != "anonymous" and self.chance(0.4):
            halves = [title + self.section(), self.section()]
            return self.advert().join(
                f"<div class='story'>{half}</div>" for half in halves
            )
        if self.chance(0.5):
            wrapper_tag = "header" if self.style == "semantic" else "div"
            title = f"<{wrapper_tag}>{title}</{wrapper_tag}>"
        sections = [
            f"<div>{self.section()}</div>" for _ in range(self.random.randint(1, 3))
        ]
        return self.part("article", title + "".join(sections))

    def section(self) -> str:
        blocks = []
        for _ in range(self.random.choice([1, 1, 2, 3, 5, 8, 13])):
            if self.chance(0.1):
                blocks.append(self.content(self.random.choice(["h2", "h3"]), 1, 8))
            blocks.append(
                self.content("p", *self.random.choice([(1, 12), (8, 60), (30, 160)]))
            )
            if self.chance(0.08):
                blocks.append(
                    f"<ul>{''.join(self.content('li', 1, 14) for _ in range(3))}</ul>"
                )
            if self.style in ("semantic", "named") and self.chance(0.08):
                blocks.append(self.advert())
            if self.chance(0.06):
                blocks.append(self.links(1, 8))
        return "".join(blocks)

    def content(self, tag: str, min_words: int, max_words: int) -> str:
        words = self.words(min_words, max_words).split()
        self.kept.append(" ".join(words))
        if len(words) > 2 and self.chance(0.3):
            n_link_words = self.random.randint(1, min(len(words) * 2 // 3, 8))
            words[:n_link_words] = [f"<a href='/'>{' '.join(words[:n_link_words])}</a>"]
        return f"<{tag}>{' '.join(words)}</{tag}>"

    def header(self) -> str:
        return self.part(
            "header", f"<div>{self.link(1, 3)}</div><p>{self.words(2, 10)}</p>"
        )

    def menu(self) -> str:
        inline_links = " | ".join(self.link(1, 2) for _ in range(5))
        return self.part("menu", self.links(1, 2) if self.chance(0.7) else inline_links)

    def notice(self) -> str:
        return self.part(
            "notice", f"<p>{self.chatter()} {self.some(lambda: self.link(1, 3))}</p>"
        )

    def advert(self) -> str:
        return self.part(
            "advert", self.link(2, 12) if self.chance(0.4) else self.words(2, 25)
        )

    def sidebar(self) -> str:
        widgets = self.some(
            lambda: self.links(2, 10), lambda: f"<p>{self.chatter()}</p>"
        )
        return self.part("sidebar", self.heading() + widgets)

    def form(self) -> str:
        return self.part("form", f"<p>{self.words(3, 20)}</p><input name='address'>")

    def comments(self) -> str:
        render_author = self.random.choice([self.link, self.words])
        comments = [
            f"<div><div>{render_author(1, 2)} {self.words(1, 4)}</div><p>{self.chatter()}</p></div>"
            for _ in range(self.random.randint(1, 5))
        ]
        return self.part("comments", self.heading() + "".join(comments))

    def footer(self) -> str:
        return self.part(
            "footer", f"{self.some(lambda: self.links(1, 3))}<p>{self.chatter()}</p>"
        )

    def heading(self) -> str:
        tag = self.random.choice(["h2", "h3", "h4"])
        return f"<{tag}>{self.words(1, 4)}</{tag}>"

    def chatter(self) -> str:
        return self.words(30, 200) if self.chance(0.15) else self.words(3, 35)

    def part(self, section_type: str, inner_html: str) -> str:
        tag, class_name = _PAGE_SECTIONS[section_type]
        if self.style == "flat":
            return f"{inner_html}<hr>"
        # Even well-structured pages have some containers without a descriptive class name.
        if self.style == "anonymous" or (
            section_type != "advert" and self.chance(0.25)
        ):
            return f"<div class='box'>{inner_html}</div>"
        if self.style == "semantic" and tag:
            return f"<{tag}>{inner_html}</{tag}>"
        return f"<div class='{class_name}'>{inner_html}</div>"

    def some(self, *renderers) -> str:
        return "".join(render() for render in renderers if self.chance(0.65))

    def links(self, min_words: int, max_words: int) -> str:
        items = [
            f"<li>{self.link(min_words, max_words)}</li>"
            for _ in range(self.random.randint(2, 6))
        ]
        return f"<ul>{''.join(items)}</ul>"

    def link(self, min_words: int, max_words: int) -> str:
        return f"<a href='/'>{self.words(min_words, max_words)}</a>"

    def words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            [f"w{next(self.serials)}"] * self.random.randint(min_words, max_words)
        )

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability
