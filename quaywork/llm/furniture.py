"""Markup-based boilerplate detection: menus, sidebars, adverts, notices and reader comments.

Text density cannot distinguish these from an article when they contain plain prose. A boilerplate
marker is a tag, an ARIA role, a word in a class name or id, or a label at the start of a container.
"""

import re
from collections.abc import Iterator

from quaywork.llm.html_tree import INLINE, Element, Page

# Minimum text length to count as an article rather than a tagline or caption.
MIN_ARTICLE_CHARS = 200

# Tags, ARIA roles and words in class names or ids that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form label menu nav object select svg template "
    "video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner comment complementary contentinfo dialog form menu menubar "
    "navigation search toolbar".split()
)
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS.union(
    "banner breadcrumb breadcrumbs comment commentlist comments consent cookie cookies copyright "
    "disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice pagination "
    "paywall popup related replies reply respond share sidebar signup social subscribe toolbar "
    "topbar trending widget".split()
)
# Words that can name a wrapper around both article and boilerplate, as in content-sidebar-wrap.
_LAYOUT_WORDS = frozenset({"content", "layout"})
# A class such as has-sidebar or tag-social describes the content, not the element.
_MODIFIER_CLASS = re.compile(r"(?<![a-z])(?:has|with|no|tag|category)[-_]\S*")
_COMPOUND_BAR_WORD = re.compile(r"(side|top|tool)[-_]?bar", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Advert labels and comment section headings in English, German, French and Spanish.
_BOILERPLATE_LABEL = re.compile(
    r"(?P<advert>advertisement|sponsored|anzeige|werbung|publicité|publicidad)"
    r"|(?:\d{1,6} |reader )?(?:comments|kommentare|commentaires|comentarios)(?: \(\d{1,6}\))?"
    r"|\d{1,6} (?:comment|replies|responses)|leave a (?:comment|reply)",
    re.IGNORECASE,
)
_SUBHEADINGS = frozenset("h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = frozenset({"div", "section"})


def detect_boilerplate(page: Page) -> list[bool]:
    """Return, for each element, whether it or any of its ancestors is boilerplate."""
    elements = page.elements
    flags = _flag_boilerplate_markers(elements)
    for element in (*_find_labelled_containers(page), *_find_nested_articles(elements)):
        flags[element.number] = True
    for element in list(_find_content_wrappers(elements, flags)):
        flags[element.number] = False
    return _propagate_to_descendants(elements, flags)


def _flag_boilerplate_markers(elements: list[Element]) -> list[bool]:
    in_article = _propagate_to_descendants(
        elements, [e.tag in ("article", "main") for e in elements]
    )
    return [
        _has_boilerplate_marker(element, inside)
        for element, inside in zip(elements, in_article)
    ]


def _has_boilerplate_marker(element: Element, in_article: bool) -> bool:
    if element.tag in _BOILERPLATE_TAGS or (element.tag == "header" and not in_article):
        return True
    if not (attrs := element.attributes):
        return False
    words = _extract_name_words(element)
    # Inline elements only match advert words, since syntax highlighters use a "comment" class.
    return bool(
        words & (_ADVERT_WORDS if element.tag in INLINE else _BOILERPLATE_WORDS)
        or (
            words - {"site", "page"} == {"header"}
            and not in_article
            and element.tag not in INLINE
        )
        or attrs.get("role") in _BOILERPLATE_ROLES
        or "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attrs.get("style", ""))
    )


def _extract_name_words(element: Element) -> set[str]:
    names = f"{element.attributes.get('class', '')} {element.attributes.get('id', '')}"
    names = _MODIFIER_CLASS.sub("", names)
    names = _COMPOUND_BAR_WORD.sub(lambda match: f" {match[1].lower()}bar ", names)
    return set(map(str.lower, _NAME_WORD.findall(names)))


def _find_labelled_containers(page: Page) -> Iterator[Element]:
    """Yield containers that start with a comments heading, and short ones labelled as adverts."""
    text_runs = [(element, text) for element, raw in page.runs if (text := raw.strip())]
    matches = (_BOILERPLATE_LABEL.fullmatch(text) for _, text in text_runs)
    labels = [(index, label) for index, label in enumerate(matches) if label]
    if not labels:
        return
    chars = _subtree_sums(page.elements, [element.chars for element in page.elements])
    h1_counts = _subtree_sums(
        page.elements, [element.tag == "h1" for element in page.elements]
    )
    for index, label in labels:
        node, tags = text_runs[index][0], set()
        while node.parent and chars[node.number] == len(label[0]):
            tags.add(node.tag)
            node = node.parent
        # The preceding text is inside the container unless its element started before it.
        is_first = index == 0 or text_runs[index - 1][0].number < node.number
        eligible = (
            chars[node.number] < MIN_ARTICLE_CHARS
            if label["advert"]
            else tags & _SUBHEADINGS
        )
        if (
            tags
            and is_first
            and eligible
            and node.tag in _CONTAINER_TAGS
            and not h1_counts[node.number]
        ):
            yield node


def _find_nested_articles(elements: list[Element]) -> Iterator[Element]:
    """Yield nested articles that follow the outer article's headline and body text.

    This is how the HTML standard marks up reader comments.
    """
    outermost: list[Element | None] = [None] * len(elements)
    titled_articles = set()
    body_chars = [0] * len(elements)
    for element in elements[1:]:
        outer = outermost[element.parent.number]
        outermost[element.number] = outer or (
            element if element.tag == "article" else None
        )
        if outer and element.tag == "h1":
            titled_articles.add(outer)
        elif outer in titled_articles and element.tag == "p":
            body_chars[outer.number] += element.chars
        elif (
            outer
            and element.tag == "article"
            and body_chars[outer.number] >= MIN_ARTICLE_CHARS
        ):
            yield element


def _find_content_wrappers(
    elements: list[Element], flags: list[bool]
) -> Iterator[Element]:
    """Yield flagged elements that are false positives because they contain the article itself.

    Such an element wraps the page's ``main`` element, or an ``h1`` with body text that outweighs
    all unflagged text, or nearly the whole page, as forms do on some sites.
    """
    non_link_chars = [0 if element.in_link else element.chars for element in elements]
    unflagged_chars = sum(
        n
        for n, flag in zip(non_link_chars, _propagate_to_descendants(elements, flags))
        if not flag
    )
    chars = _subtree_sums(elements, [element.chars for element in elements])
    main_counts = _subtree_sums(
        elements, [element.tag == "main" for element in elements]
    )
    has_headline = [element.tag == "h1" for element in elements]

    for element in reversed(elements[1:]):
        n, parent_index = element.number, element.parent.number
        if flags[n]:
            is_article = non_link_chars[n] >= max(
                MIN_ARTICLE_CHARS, 2 * unflagged_chars
            )
            is_dominant = is_article or 2 * chars[n] > chars[0]
            is_titled = has_headline[n] and element.tag != "header"
            is_layout = (
                element.tag == "form" or _extract_name_words(element) & _LAYOUT_WORDS
            )
            wraps_page = (
                is_layout
                and is_article
                and not unflagged_chars
                and 4 * chars[n] > 3 * chars[0]
            )
            if not (main_counts[n] or (is_titled and is_dominant) or wraps_page):
                continue
            yield element
        non_link_chars[parent_index] += non_link_chars[n]
        has_headline[parent_index] |= has_headline[n]


def _propagate_to_descendants(elements: list[Element], flags: list[bool]) -> list[bool]:
    """Return, for each element, whether it or any of its ancestors is flagged."""
    flags = flags.copy()
    for element in elements[1:]:
        flags[element.number] |= flags[element.parent.number]
    return flags


def _subtree_sums(elements: list[Element], values: list[int]) -> list[int]:
    sums = values.copy()
    for element in reversed(elements[1:]):
        sums[element.parent.number] += sums[element.number]
    return sums
