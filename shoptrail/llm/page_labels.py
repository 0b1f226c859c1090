"""Generate training examples for the block classifier without manual labelling.

Many pages identify their article through tags and class names. These cues provide weak labels for
their blocks. Article text is also inserted into synthetic layouts, so that a crawl with few
templates still yields varied menus, notices and comments. Finally, roles are masked in some
examples so that the classifier learns to predict from text, structure and context alone.
"""

from collections import Counter
from html import escape
from random import Random

from shoptrail.llm.html_blocks import Block, compute_ancestor_distances
from shoptrail.llm.page_roles import (
    ARTICLE,
    CONTENT_ROLES,
    BOILERPLATE_ROLES,
    MAIN_AREA,
    read_blocks,
)

# A page's blocks and a label per block: whether it is article content, or None if unknown.
Example = tuple[list[Block], list[bool | None]]

# Typical phrases for each boilerplate role.
_BOILERPLATE_PHRASES = {
    "menu": [
        "Home",
        "About us",
        "Contact",
        "News",
        "Log in",
        "Next page",
        "Skip to content",
    ],
    "header": ["Welcome to our site", "News and views since 1999"],
    "footer": ["© 2020 All rights reserved.", "Privacy policy and terms of use"],
    "sidebar": ["Related articles", "Most read", "You may also like"],
    "notice": [
        "We use cookies to improve your experience. By using this site you accept them."
    ],
    "advert": [
        "Advertisement",
        "Sponsored: buy now and save 50% with this limited offer!",
    ],
    "form": ["Subscribe to our newsletter", "Your email address", "Sign up"],
    "sharing": ["Share this article", "Follow us", "Print"],
    "comments": [
        "Comments",
        "Leave a reply",
        "Reply",
        "Great post, thanks for sharing!",
    ],
}
# HTML templates for a paragraph, with the most common first.
_PARAGRAPH_TEMPLATES = ["<p>{}</p>", "<div>{}</div>", "<div><p>{}</p></div>"]


def label_by_markup(blocks: list[Block]) -> list[bool | None]:
    """Label article blocks from the markup; all labels are False if no article is marked.

    The *core* is the element with the most non-link text under the most informative content role.
    The headline and the article containing the core are labelled True; with only a main area, the
    core takes the article's place. Other blocks under that role may be unmarked comments or
    teasers, so they stay unlabelled.
    """
    text_lengths = {role: Counter() for role in (ARTICLE, MAIN_AREA)}
    for block in blocks:
        for role in (
            () if block.path & BOILERPLATE_ROLES else block.path & CONTENT_ROLES
        ):
            text_lengths[role][block.parent] += len(block.text) * (1 - block.link_share)
    role = (
        ARTICLE
        if 4 * text_lengths[ARTICLE].total() >= text_lengths[MAIN_AREA].total()
        else MAIN_AREA
    )
    if not text_lengths[role].total():
        return [False] * len(blocks)
    [(parent, _)] = text_lengths[role].most_common(1)
    core_index = next(
        i for i, b in enumerate(blocks) if b.parent == parent and role in b.path
    )
    has_headline = any({"h1", role} <= block.path for block in blocks)

    def label_block(block: Block, distance: int) -> bool | None:
        boilerplate_roles = block.path & BOILERPLATE_ROLES
        in_core_article = (
            role in block.path and block.article == blocks[core_index].article
        )
        if "h1" in block.path and boilerplate_roles <= {"header"}:
            return in_core_article if has_headline else None
        if boilerplate_roles or role not in block.path:
            return False
        return True if in_core_article and (role == ARTICLE or not distance) else None

    return list(
        map(label_block, blocks, compute_ancestor_distances(blocks, core_index))
    )


def mask_roles(example: Example, rng: Random) -> Example:
    """Randomly mask roles to simulate less semantic markup. The example may be left unchanged.

    Boilerplate inside the article keeps its roles, except comments when content roles are removed.
    Otherwise the classifier would learn to reject the article's short paragraphs and link lists.
    """
    blocks, labels = example
    article_id = next(
        block.article for block, label in reversed(list(zip(*example))) if label
    )
    replacement_roles = rng.choice([None, None, {MAIN_AREA}, set(), set()])
    mask_probability = rng.choice([0, 0, 0.7, 1])
    masked_outside = {
        role for role in sorted(BOILERPLATE_ROLES) if rng.random() < mask_probability
    }
    masked_inside = (
        masked_outside & {"comments"} if replacement_roles == set() else set()
    )

    def mask_block(block: Block) -> Block:
        in_article = ARTICLE in block.path and block.article == article_id
        path = block.path - (masked_inside if in_article else masked_outside)
        if replacement_roles is not None and path & CONTENT_ROLES:
            path = path - CONTENT_ROLES | replacement_roles
        return block._replace(path=path)

    return list(map(mask_block, blocks)), labels


class LayoutGenerator:
    """Generates synthetic pages by inserting crawled paragraphs into random layouts."""

    def __init__(self, paragraphs: list[str], rng: Random):
        self.random = rng
        self.paragraphs = paragraphs

    def example(self) -> Example:
        """Generate one example page. All boilerplate has a role, so every block is labelled."""
        blocks = read_blocks(self._page())
        labels = [
            bool("headline" in b.path or not b.path & BOILERPLATE_ROLES) for b in blocks
        ]
        return [
            block._replace(path=block.path - {"headline"}) for block in blocks
        ], labels

    def _page(self) -> str:
        level = 1 if self._chance(0.85) else 2
        headline = self._boxed(
            f"<h{level} id=headline>{self._words(1, 12)}</h{level}>", 0.15
        )
        headline = self._marked("header", headline) if self._chance(0.2) else headline
        above, inside = self.random.choice(
            [("", headline)] * 6 + [(headline, "")] * 2 + [("", "")]
        )
        if self._chance(0.2):
            inside += self._furniture("sharing")
        if self._chance(0.12):
            # Without a container, only its tags distinguish the article from adjacent blocks.
            content = headline + self._body(_PARAGRAPH_TEMPLATES[0], 0)
        else:
            body = self._boxed(
                self._body(
                    self._pick(_PARAGRAPH_TEMPLATES[0], _PARAGRAPH_TEMPLATES), 0.04
                ),
                0.3,
            )
            body += self._some(0.12, "sharing", "comments", "footer", "form")
            content = f"{above}<article>{inside}{body}</article>"
        content += self._some(
            0.25, "sharing", "advert", "sidebar", "form", "comments", "comments"
        )
        if self._chance(0.45):
            content = self._some(0.2, "menu") + content + self._some(0.4, "sidebar")
            content = self._marked(MAIN_AREA, content)
        top = self._some(0.6, "header", "menu") + self._some(
            0.3, "notice", "advert", "sidebar"
        )
        bottom = self._some(0.3, "sidebar", "advert", "form") + self._some(
            0.8, "footer"
        )
        if self._chance(0.1):
            page = f"<table><tr><td>{top}<td>{content}<tr><td>{bottom}</table>"
        else:
            page = self._boxed(top + self._boxed(content, 0.3) + bottom, 0.4)
        page += self._some(0.2, "notice")
        return f"<html><body>{page}</body></html>" if self._chance(0.9) else page

    def _body(self, paragraph_template: str, boilerplate_probability: float) -> str:
        parts = []
        for _ in range(self.random.choice([1, 1, 2, 3, 4, 6, 9, 14])):
            link = f" <a>{self._words(1, 4)}</a>" if self._chance(0.15) else ""
            style = self.random.choice(["b", "em", "span"] + [""] * 20)
            text = (
                f"<{style}>{self._paragraph()}</{style}>"
                if style
                else self._paragraph()
            )
            parts.append(paragraph_template.format(text + link))
            if self._chance(0.25):
                parts.append(self._inset())
            parts.append(
                self._some(
                    boilerplate_probability, "advert", "sidebar", "form", "notice"
                )
            )
        return "".join(parts)

    def _inset(self) -> str:
        first = self._words(1, 10)
        second = self._words(1, 20)
        credit = f" © {self._words(1, 3)}" if self._chance(0.4) else ""
        level = self.random.choice("234")
        list_tag = self.random.choice(["ul", "ol"])
        return self.random.choice(
            [
                f"<h{level}>{first}</h{level}><p>{self._paragraph()}</p>",
                f"<section><h{level}>{first}</h{level}><p>{self._paragraph()}</p></section>",
                f"<{list_tag}><li>{first}<li>{second}<li>{self._words(1, 9)}</{list_tag}>",
                f"<blockquote><p>{self._paragraph()}</p></blockquote>",
                f"<table><tr><th>{self._words(1, 2)}<td>{first}<tr><td>{second}</table>",
                f"<figure><figcaption>{second}{credit}</figcaption></figure>",
                f"<pre><code>{second}</code></pre>",
                f"<p><a>{first}</a></p>",
            ]
        )

    def _furniture(self, role: str) -> str:
        def make_text(max_words: int) -> str:
            text = self._words(1, max_words)
            return (
                self.random.choice(_BOILERPLATE_PHRASES[role])
                if self._chance(0.3)
                else text
            )

        def make_links(max_words: int) -> str:
            links = [
                f"<a>{make_text(max_words)}</a>"
                for _ in range(self.random.randint(2, 5))
            ]
            return (
                f"<ul><li>{'<li>'.join(links)}</ul>"
                if self._chance(0.7)
                else " | ".join(links)
            )

        def make_comments() -> str:
            author = self.random.choice(
                ["", "", "<b>{}</b>", "<a>{}</a> 12:30", "{}", "<p>{}</p>"]
            )
            tag = self.random.choice(["div", "div", "li", "article", "span"])
            names = (
                self._words(1, 2) for _ in range(self.random.choice([1, 2, 3, 4, 7]))
            )
            return "".join(
                f"<{tag}>{author.format(n)}<p>{make_text(70)}</p></{tag}>"
                for n in names
            )

        def make_teasers() -> str:
            tag = self.random.choice(["div", "article"])
            teasers = (
                f"<h3><a>{make_text(8)}</a></h3><p>{make_text(25)}</p>"
                for _ in range(4)
            )
            return "".join(
                f"<{tag}>{teaser}</{tag}>" for teaser in teasers if self._chance(0.6)
            )

        level = "1" if role == "header" else self.random.choice("234")
        heading = f"<h{level}>{make_text(3)}</h{level}>" if self._chance(0.6) else ""
        note = f"<p>{make_text(35)}</p>" if self._chance(0.5) else make_text(25)
        if role == "comments":
            inner_html = heading + make_comments()
        elif role == "sidebar" and self._chance(0.6):
            inner_html = heading + (
                make_teasers() if self._chance(0.4) else make_links(8)
            )
        elif role == "footer" and self._chance(0.35):
            inner_html = (
                f"© {make_text(10)}"
                + f" <a>{make_text(2)}</a>" * self.random.choice([0, 0, 2, 5])
            )
        elif role in ("menu", "sharing"):
            inner_html = make_links(2)
        elif role in ("header", "footer", "sidebar"):
            inner_html = heading * (role != "footer") + self._pick(
                note, [make_links(6), make_links(2) + note]
            )
        else:
            inner_html = self._pick(
                note, [heading + note, f"{note} <a>{make_text(3)}</a>"]
            )
        return self._marked(role, inner_html)

    def _some(self, probability: float, *roles: str) -> str:
        selected = [role for role in roles if self._chance(probability)]
        return "".join(
            map(self._furniture, self.random.sample(selected, len(selected)))
        )

    @staticmethod
    def _marked(role: str, inner_html: str) -> str:
        return f'<div class="{role}">{inner_html}</div>'

    def _boxed(self, inner_html: str, probability: float) -> str:
        return f"<div>{inner_html}</div>" if self._chance(probability) else inner_html

    def _paragraph(self) -> str:
        return escape(self.random.choice(self.paragraphs))

    def _words(self, min_words: int, max_words: int) -> str:
        count = self.random.randint(min_words, max_words)
        return " ".join(self._paragraph().split(maxsplit=count)[:count])

    def _pick(self, default: str, alternatives: list[str]) -> str:
        return default if self._chance(0.4) else self.random.choice(alternatives)

    def _chance(self, probability: float) -> bool:
        return self.random.random() < probability
