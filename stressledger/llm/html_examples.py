"""Synthetic labelled pages for training the extractor: random text in common site layouts.

Each page marks its regions with semantic tags, with descriptive class names, or not at all.
"""

from collections.abc import Callable, Iterator, Sequence
from random import Random
from typing import TypeVar

from stressledger.llm.html_features import REGION_KEYWORDS, BOILERPLATE_PHRASES

T = TypeVar("T")

_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
}


class _PageGenerator:
    """Generates one random page. `main_blocks` collects the article blocks in generation order."""

    def __init__(self, rng: Random):
        self._random = rng
        self._style = rng.choice(["semantic", "semantic", "classes", "classes", "bare"])
        self.main_blocks: list[str] = []

    def _maybe(self, probability: float) -> bool:
        return self._random.random() < probability

    def _pick(self, options: Sequence[T]) -> T:
        return self._random.choice(options)

    def _some(self, min_count: int, max_count: int, generate: Callable[[], str]) -> str:
        return "".join(
            generate() for _ in range(self._random.randint(min_count, max_count))
        )

    def _words(self, min_words: int, max_words: int) -> str:
        lengths = self._random.choices(
            range(2, 10), k=self._random.randint(min_words, max_words)
        )
        return " ".join(
            "".join(self._random.choices("aeioudlnrst", k=n)) for n in lengths
        )

    def _stock(self) -> str:
        phrase = self._pick([*BOILERPLATE_PHRASES, *[""] * 8 * (self._style != "bare")])
        return f"{self._words(1, 4)} {phrase} {self._words(1, 14)}{self._pick('. ')}"

    def _links(self) -> str:
        max_words = self._pick([1, 2, 8])
        as_list = self._maybe(0.7)
        template = '<li><a href="/">{}</a></li>' if as_list else '<a href="/">{}</a> | '
        links = self._some(2, 7, lambda: template.format(self._words(1, max_words)))
        return f"<ul>{links}</ul>" if as_list else links

    def _region(self, region: str, inner_html: str) -> str:
        tag = "div"
        class_name = self._pick(REGION_KEYWORDS[region].split())
        if self._style == "semantic" and region in _SEMANTIC_TAGS:
            tag, class_name = _SEMANTIC_TAGS[region], ""
        elif self._style == "bare":
            class_name = f"x{self._random.randrange(99)}"
        elif self._maybe(0.2):
            tag = "section"
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def _comment(self) -> str:
        tag = self._pick(
            ["div", "li", "article" if self._style == "semantic" else "div"]
        )
        author = self._pick(
            ["", f'<div><a href="/">{self._words(1, 2)}</a> wrote</div>']
        )
        body = f"<p>{self._words(3, 30 if self._style == 'bare' else 90)}.</p>"
        reply_link = '<a href="/">Reply</a>' * self._maybe(0.5)
        body = self._region("content", body) if self._maybe(0.3) else body
        return f"<{tag}>{author}{body}{reply_link}</{tag}>"

    def _furniture(self, region: str) -> str:
        heading = "<h{0}>{1}</h{0}>".format(
            self._random.randint(2, 4), self._words(1, 3)
        )
        blurb = f"{self._words(5, 20 if self._style == 'bare' else 80)}."
        note = self._pick([self._stock(), f"<p>{self._stock()}</p>"])
        if self._style != "bare" and self._maybe(0.4):
            note = self._pick([blurb, f"<p>{blurb}</p>"])
        if region == "form":
            label_text = self._words(1, 3)
            button_text = self._words(1, 2)
            fields = f"<label>{label_text}</label><input><button>{button_text}</button>"
            return f"<form>{heading * self._maybe(0.3)}{note * self._maybe(0.6)}{fields}</form>"
        if region == "header":
            title_template = self._pick(
                ["<h1>{}</h1>", '<h1><a href="/">{}</a></h1>', "<b>{}</b>"]
            )
            inner_html = title_template.format(self._words(1, 3)) + self._pick(
                ["", note, self._links()]
            )
        elif region == "comment":
            inner_html = "<h3>Comments</h3>" * self._maybe(0.7) + self._some(
                1, 5, self._comment
            )
        elif region in ("sidebar", "related"):
            variants = [
                self._links(),
                self._links(),
                f"<p>{blurb}</p>{self._links()}",
                note,
            ]
            inner_html = heading * self._maybe(0.7) + self._pick(variants)
        elif region == "menu":
            inner_html = self._links()
        else:
            inner_html = note + self._links() * self._maybe(0.4 * (region == "footer"))
        return self._region(region, inner_html)

    def _any_of(self, probability: float, *regions: str) -> str:
        return "".join(
            self._furniture(region) for region in regions if self._maybe(probability)
        )

    def _main(self, tag: str, min_words: int, max_words: int, suffix: str = "") -> str:
        text = self._words(min_words, max_words) + suffix
        if self._maybe(0.02):
            text = " ".join(self._stock().split())
        self.main_blocks.append(text)
        first_word, space, rest = text.partition(" ")
        inline_template = self._pick([*["{}"] * 6, "<b>{}</b>", '<a href="/">{}</a>'])
        return f"<{tag}>{inline_template.format(first_word)}{space}{rest}</{tag}>"

    def _passage(self, paragraph_tag: str) -> str:
        variant = self._random.randrange(20)
        if variant == 0:
            return "<{0}>{1}</{0}>".format(
                self._pick(["ul", "ol"]),
                self._some(2, 5, lambda: self._main("li", 1, 15)),
            )
        if variant == 1:
            cells = self._some(2, 6, lambda: self._main(self._pick(["td", "th"]), 1, 4))
            return f"<table><tbody><tr>{cells}</tr></tbody></table>"
        if variant == 2:
            outer_tag, inner_tag = self._pick(
                [("blockquote", "p"), ("figure", "figcaption"), ("dl", "dd")]
            )
            return f"<{outer_tag}>{self._main(inner_tag, 3, 40, '.')}</{outer_tag}>"
        if variant < 5:
            return self._main(
                self._pick(["h2", "h2", "h3", "h4", "pre", "blockquote"]), 1, 9
            )
        if variant < 7 and self._style != "bare":
            return self._furniture(self._pick([*REGION_KEYWORDS][3:]))
        max_words = self._pick([4, 20, 60, 60, 120])
        return self._main(
            paragraph_tag, 1, max_words, self._pick([".", ".", ".", "", "!"])
        )

    def _article(self) -> str:
        paragraph_tag = self._pick([*["p"] * 6, "div"])
        header = (
            self._main(self._pick([*["h1"] * 7, "h2"]), 1, 12)
            if self._maybe(0.9)
            else ""
        )
        if self._style != "bare":
            header += self._any_of(0.2, "byline")
            header = self._region("header", header) if self._maybe(0.25) else header

        def generate_section() -> str:
            first_paragraph = self._main(
                paragraph_tag, 1 if self._maybe(0.2) else 20, 90, "."
            )
            return first_paragraph + self._some(
                0, 7, lambda: self._passage(paragraph_tag)
            )

        if self._maybe(0.15):
            body = self._some(2, 3, lambda: f"<section>{generate_section()}</section>")
        else:
            body = (
                self._region("content", generate_section())
                if self._maybe(0.4)
                else generate_section()
            )
        footer = self._any_of(
            0.12 * (self._style != "bare"), "related", "footer", "comment"
        )
        if self._maybe(0.06):
            footer += f"<h2>Comments</h2>{self._some(1, 5, self._comment)}"
        if self._style == "semantic":
            tag = self._pick(["article", "article", "article", "main"])
            if header.startswith("<h1>") and self._maybe(0.2):
                return f"{header}<{tag}>{body}{footer}</{tag}>"
            return f"<{tag}>{header}{body}{footer}</{tag}>"
        return (
            self._region("content", header + body + footer)
            if self._maybe(0.9)
            else header + body
        )

    def html(self) -> str:
        article = self._article() if self._maybe(0.95) else ""
        main_column = article + self._any_of(0.35, "related", "comment", "form")
        if self._style != "bare" and self._maybe(0.4):
            main_column = self._pick(
                [f"<main>{main_column}</main>", self._region("content", main_column)]
            )
        columns = self._random.sample([main_column, self._any_of(0.6, "sidebar")], 2)
        layout = self._pick(
            [
                *["{}{}"] * 4,
                "<div><div>{}</div><div>{}</div></div>",
                "<table><tr><td>{}</td><td>{}</td></tr></table>",
            ]
        )
        top = self._any_of(0.6, "notice", "header", "menu", "advert")
        bottom = self._any_of(0.2, "advert", "notice") + self._any_of(0.9, "footer")
        if self._style == "semantic" and article:
            distractor = f"<div><p>{self._words(3, 50)}.</p></div>"
            top = top + distractor * self._maybe(0.2)
            bottom = distractor * self._maybe(0.2) + bottom
        if self._style == "bare" and self._maybe(0.3):
            rows = [
                [self._pick([self._links(), self._words(1, 4)])],
                columns,
                [self._stock()],
            ]
            return "<table>" + "".join(f"<tr><td>{'<td>'.join(row)}" for row in rows)
        return f"<html><body>{top}{layout.format(*columns)}{bottom}</body></html>"


def generate_synthetic_pages(count: int, seed: int = 0) -> Iterator[tuple[str, str]]:
    """Yield `(html, main_text)` for `count` synthetic pages."""
    rng = Random(seed)
    for _ in range(count):
        generator = _PageGenerator(rng)
        yield generator.html(), "\n\n".join(generator.main_blocks)
