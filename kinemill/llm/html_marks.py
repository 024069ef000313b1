"""Classify HTML elements as article content or boilerplate by tag, role, classes and id.

Class and id names are only hints. `ad-slot` is almost always an advert, but `related-work` may be
an article section and `content-sidebar-wrap` the whole layout. Names therefore get a confidence
level, and the final decision depends on the page structure and other pages from the same host.
"""

import re
from enum import IntEnum

_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Tags and ARIA roles that are boilerplate by definition.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner comment complementary contentinfo dialog menu menubar navigation"
    " search toolbar".split()
)
# Class and id keywords: user comments, strong signals that have no other use in markup, and weak
# signals, which are common words that an author might also use for content.
_COMMENT_WORDS = frozenset("comment commentlist comments disqus".split())
_STRONG_BOILERPLATE_WORDS = _COMMENT_WORDS | frozenset(
    "ad ads adsbygoogle adsense adslot adunit advert advertisement advertising adverts breadcrumb"
    " breadcrumbs consent cookie cookies footer gdpr masthead nav navbar newsletter outbrain pager"
    " pagination popup promo sidebar sponsored subscribe taboola toolbar topbar".split()
)
_WEAK_BOILERPLATE_WORDS = frozenset(
    "alert banner dialog menu modal navigation notice recommended related replies reply respond"
    " search share sharing social sponsor widget".split()
)
# Keywords for the article itself, for wrappers, and for generic layout components or positions.
_ARTICLE_WORDS = frozenset("article entry post story".split())
_CONTENT_WORDS = _ARTICLE_WORDS | frozenset("articles content main page posts".split())
_WRAPPER_WORDS = frozenset("columns container grid layout row wrap wrapper".split())
_LAYOUT_WORDS = frozenset(
    "area bar block body bottom box button buttons div form global icons inner item items left link"
    " links list outer panel primary right secondary section site slot text thread top unit".split()
)
# Prefixes and suffixes that indicate a state, as in `has-sidebar` and `comments-open`.
_STATE_PREFIXES = frozenset("category has is no tag with without".split())
_STATE_SUFFIXES = frozenset("closed disabled enabled free open".split())

_BOILERPLATE_WORDS = _STRONG_BOILERPLATE_WORDS | _WEAK_BOILERPLATE_WORDS
_KNOWN_WORDS = _BOILERPLATE_WORDS | _CONTENT_WORDS | _WRAPPER_WORDS | _LAYOUT_WORDS


class BoilerplateLevel(IntEnum):
    """Confidence that an element is boilerplate rather than article content."""

    NONE = 0
    # The name contains a boilerplate keyword but is ambiguous.
    DOUBTFUL = 1
    # A boilerplate name, or a form. Some sites still put the article inside such elements.
    LIKELY = 2
    CERTAIN = 3


def is_article(tag: str, classes: str) -> bool:
    """Return whether the tag or classes identify the element as a single article."""
    return tag == "article" or not _ARTICLE_WORDS.isdisjoint(classes.lower().split())


def classify_element(
    tag: str, attributes: dict[str, str], in_article: bool
) -> BoilerplateLevel:
    """Return an element's boilerplate level. `in_article` also covers the page's main content."""
    if tag in _BOILERPLATE_TAGS or tag == "header" and not in_article:
        return BoilerplateLevel.CERTAIN
    min_level = BoilerplateLevel.LIKELY if tag == "form" else BoilerplateLevel.NONE
    if not attributes:
        return min_level
    if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    ):
        return BoilerplateLevel.CERTAIN
    if not _BOILERPLATE_ROLES.isdisjoint(attributes.get("role", "").lower().split()):
        return BoilerplateLevel.CERTAIN
    return max(min_level, _classify_by_attributes(tag, attributes, in_article))


def _classify_by_attributes(
    tag: str, attributes: dict[str, str], in_article: bool
) -> BoilerplateLevel:
    classes, ids = (
        list(map(_split_name, attributes.get(key, "").split()))
        for key in ("class", "id")
    )
    if not in_article and any(
        name in (["header"], ["site", "header"]) for name in classes + ids
    ):
        return BoilerplateLevel.LIKELY
    levels = [_classify_by_name(name, is_id=False) for name in classes]
    # The id of a heading, paragraph or section is an anchor, often generated from the content.
    if tag not in ("h1", "h2", "h3", "h4", "h5", "h6", "a", "span"):
        id_levels = [_classify_by_name(name, is_id=True) for name in ids]
        is_section = in_article and tag in ("section", "p")
        ignore_ids = is_section and all(
            _STRONG_BOILERPLATE_WORDS.isdisjoint(name) for name in ids
        )
        levels += [] if ignore_ids else id_levels
    level = max(levels, default=BoilerplateLevel.NONE)
    has_content_class = any(
        name and _CONTENT_WORDS.issuperset(name) for name in classes
    )
    return (
        BoilerplateLevel.DOUBTFUL
        if level == BoilerplateLevel.LIKELY and has_content_class
        else level
    )


def _classify_by_name(words: list[str], is_id: bool) -> BoilerplateLevel:
    if _BOILERPLATE_WORDS.isdisjoint(words):
        return BoilerplateLevel.NONE
    if words[0] in _STATE_PREFIXES or words[-1] in _STATE_SUFFIXES:
        return BoilerplateLevel.NONE
    if not _KNOWN_WORDS.issuperset(words) and (
        is_id or _STRONG_BOILERPLATE_WORDS.isdisjoint(words)
    ):
        return BoilerplateLevel.DOUBTFUL
    if not _COMMENT_WORDS.isdisjoint(words):
        return (
            BoilerplateLevel.CERTAIN
            if _KNOWN_WORDS.issuperset(words)
            else BoilerplateLevel.LIKELY
        )
    is_layout = (
        "sidebar" in words
        and words[0] in _CONTENT_WORDS
        and words[-1] in _WRAPPER_WORDS
    )
    return BoilerplateLevel.DOUBTFUL if is_layout else BoilerplateLevel.LIKELY


def _split_name(name: str) -> list[str]:
    return [token.lower() for token in _NAME_TOKEN_PATTERN.findall(name)]
