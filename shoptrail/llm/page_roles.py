"""Derive content and boilerplate roles for a page's blocks from its markup.

Sites use many names for the same element. These are normalized to a few *roles*, so that what the
block classifier learns about ``comments`` also applies to ``commentlist`` and ``replies``.
"""

from functools import lru_cache

from shoptrail.llm.html_blocks import Block, split_blocks

# The article role marks everything under it as content. The main area may contain other blocks too.
ARTICLE, MAIN_AREA = "article", "main"

# The tags, ARIA roles, and class name or id tokens that indicate each role.
_CONTENT_CUES = {
    MAIN_AREA: "main content inhalt contenu contenido",
    ARTICLE: "article entry post story prose artikel beitrag articulo",
}
_BOILERPLATE_CUES = {
    "header": "header hd hdr masthead banner topbar branding kopf entete cabecera",
    "footer": "footer foot ft ftr contentinfo copyright legal colophon imprint impressum fuss",
    "menu": "nav navi navigation menu breadcrumb breadcrumbs crumbs pagination pager toolbar",
    "sidebar": """aside side rail complementary widget widgets related recommended recommendations
        popular trending teaser teasers""",
    "notice": "cookie cookies consent gdpr notice alert popup modal dialog overlay hidden",
    "advert": """ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo
        promotion werbung publicite publicidad""",
    "form": "form newsletter subscribe signup login search",
    "sharing": "share sharing social tags byline meta bio",
    "comments": """comment comments cmt cmts reply replies respond responses discussion disqus
        feedback kommentar kommentare commentaire commentaires comentario comentarios""",
}
# Prefixes and suffixes that sites combine with a cue, as in "topnav" and "postbody".
_CUE_AFFIXES = """area bar block blog body bottom box col container content global item left links list
    main page primary reader right section site slot sub text thread top unit user wrap wrapper"""
# Generic container elements.
_NEUTRAL_TAGS = frozenset("html head body div section span".split())

CONTENT_ROLES = frozenset(_CONTENT_CUES)
BOILERPLATE_ROLES = frozenset(_BOILERPLATE_CUES)
_ROLES = {
    name: role
    for role, cues in (_CONTENT_CUES | _BOILERPLATE_CUES).items()
    for cue in cues.split()
    for affix in ["", *_CUE_AFFIXES.split()]
    for name in (affix + cue, cue + affix)
}
CUES = frozenset(_ROLES)


def read_blocks(html: str, known: frozenset[str] | None = None) -> list[Block]:
    """Parse a page into blocks and map their cues to roles. ``known`` must include all ``CUES``."""
    blocks = split_blocks(html, known)
    wrapper_cues = _find_wrapper_cues(blocks)
    return [
        block._replace(path=_resolve_roles(block.path, wrapper_cues))
        for block in blocks
    ]


@lru_cache(maxsize=4096)
def _resolve_roles(
    path: frozenset[str], ignored: frozenset[str] = frozenset()
) -> frozenset[str]:
    return frozenset(_ROLES.get(name, name) for name in path - ignored - _NEUTRAL_TAGS)


def _find_wrapper_cues(blocks: list[Block]) -> frozenset[str]:
    """Find boilerplate cues that are only layout wrappers, such as a form around the whole page.

    A wrapper contains the headline and over half of the page's text. If the page has content
    roles, only text under those roles counts towards that threshold.
    """
    headline_cues = set().union(*(block.path for block in blocks if "h1" in block.path))
    candidates = {
        name for name in headline_cues if _ROLES.get(name) in BOILERPLATE_ROLES
    }
    if not candidates:
        return frozenset()
    content_blocks = [
        block for block in blocks if _resolve_roles(block.path) & CONTENT_ROLES
    ]
    if not content_blocks:
        content_blocks, candidates = blocks, {
            name for name in candidates if _ROLES[name] != "header"
        }
    half_length = sum(len(block.text) for block in blocks) / 2
    return frozenset(
        cue
        for cue in candidates
        if sum(len(b.text) for b in content_blocks if cue in b.path) > half_length
    )
