"""Extract the visible text lines of an HTML page and classify them by their markup."""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import compress
from typing import NamedTuple
from zlib import crc32

# HTML tag names, grouped by role.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
PROSE_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form label menu nav object select svg template video".split()
)
# Maps a start tag to the open elements that it implicitly closes.
IMPLICIT_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}

# Keywords in class, id and role attributes that indicate boilerplate.
BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo related replies share sharing sidebar social sponsor sponsored
    subscribe toolbar widget""".split()
)
# Class prefixes that describe the surrounding layout rather than the element, as in "has-sidebar".
LAYOUT_WORDS = frozenset("category has no tag with without".split())
# Words that only describe the position or container of boilerplate, as in "left-sidebar" or "comment-list".
NEUTRAL_WORDS = frozenset(
    """area articles bar block body bottom box buttons container inline item left links list main page
    posts reader right section site slot text top unit user wrap wrapper""".split()
)
# Page frame keywords, which can also appear on the wrapper around the adjacent main content.
FRAME_WORDS = frozenset("footer header menu nav navbar navigation sidebar".split())

MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z)) | <[!?][^>]*+>? |
    <(?P<closing>/?)(?P<name>[A-Za-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    re.DOTALL | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}\b[^>]*>?|\Z", re.IGNORECASE) for name in RAW_TEXT_TAGS
}
HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# Outside article prose, a line with at least this link density is treated as a menu entry.
MENU_LINK_DENSITY = 0.8


class Line(NamedTuple):
    """A classified block of text. ``slot`` is a hash of its element path.

    Based on its markup, a line is boilerplate (``is_furniture``), article prose (``is_prose``) or
    neither. ``is_peripheral`` is set if any signal, even a weak one, places it outside the article.
    """

    text: str
    slot: int
    is_furniture: bool
    is_peripheral: bool
    is_prose: bool


class ElementContext(NamedTuple):
    """Parser state for an open element, including the state inherited from its ancestors.

    ``furniture`` counts the enclosing boilerplate elements. If the innermost one was identified by a
    label (class, id or role), ``labelled`` holds its offset and whether the label has only
    ``FRAME_WORDS``. ``article`` holds the offsets of the two outermost article elements. ``suspect``
    is set under a label that mixes a boilerplate keyword with other words.
    """

    name: str = ""
    slot: int = 0
    depth: int = 0
    furniture: int = 0
    labelled: tuple[int, bool] | None = None
    suspect: bool = False
    article: tuple[int, ...] = ()
    headline: bool = False
    prose: bool = False
    link: bool = False


class TextBlock(NamedTuple):
    """A block of text. ``joined_at`` is the depth of its lowest common ancestor with the previous block."""

    text: str
    context: ElementContext
    joined_at: int


def extract_page_lines(html: str | None) -> list[Line]:
    """Return a page's text blocks in order, with entities decoded and whitespace collapsed.

    If an element marked as an article contains a headline, it is the main content regardless of its
    ancestors, and everything else is boilerplate. Article elements without a headline count if they
    contain at least half of the page's text. Otherwise the article is assumed to be the lowest common
    ancestor of the headline and its body text, and anything outside it is peripheral. Malformed markup
    is handled as in browsers: unmatched end tags are ignored and unclosed elements end with their parent.
    """
    blocks = list(_iter_blocks(html or ""))
    headline_contexts = (
        block.context
        for block in blocks
        if block.context.headline and block.context.article
    )
    main_context = min(
        headline_contexts,
        key=lambda context: context.furniture,
        default=ElementContext(),
    )
    wrappers = set() if main_context.article else _find_content_wrappers(blocks)
    is_candidate = [
        block.context.furniture <= main_context.furniture
        or block.context.labelled in wrappers
        for block in blocks
    ]
    text_lengths = Counter()
    for block in compress(blocks, is_candidate):
        text_lengths[bool(block.context.article)] += len(block.text)
    has_marked_article = main_context.article or text_lengths[True] >= max(
        text_lengths[False], 1
    )
    article_range = (
        range(len(blocks))
        if has_marked_article
        else _find_article_range(blocks, is_candidate)
    )
    lines = []
    for idx, (text, context, _) in enumerate(blocks):
        in_marked_article = (
            bool(context.article)
            and context.article[: len(main_context.article)] == main_context.article
        )
        is_content = is_candidate[idx] and (in_marked_article or not has_marked_article)
        in_article = (
            in_marked_article
            if has_marked_article
            else idx in article_range and len(article_range) < len(blocks)
        )
        is_prose = is_content and in_article and context.prose and not context.suspect
        is_boilerplate = not is_content or (context.link and not is_prose)
        is_peripheral = is_boilerplate or context.suspect or idx not in article_range
        lines.append(Line(text, context.slot, is_boilerplate, is_peripheral, is_prose))
    return lines


def _find_content_wrappers(blocks: list[TextBlock]) -> set[tuple[int, bool]]:
    """Find content wrappers mislabelled as boilerplate: a frame with most of the text, or any element with all of it."""
    length_by_label = Counter()
    for text, context, _ in blocks:
        if not context.link and (context.labelled or not context.furniture):
            length_by_label[context.labelled] += len(text)
    total = length_by_label.total()
    return {
        label
        for label, length in length_by_label.items()
        if label and (length == total or (label[1] and 2 * length > total))
    }


def _find_article_range(blocks: list[TextBlock], is_candidate: list[bool]) -> range:
    """Return the block range under the lowest common ancestor of the first headline and the longest block after it."""
    candidates = list(compress(range(len(blocks)), is_candidate))
    first = next(
        (idx for idx in candidates if blocks[idx].context.headline), len(blocks)
    )
    after_headline = [idx for idx in candidates if idx > first]
    last = max(
        after_headline,
        key=lambda idx: (blocks[idx].context.prose, len(blocks[idx].text)),
        default=None,
    )
    if last is None:
        return range(len(blocks))
    ancestor_depth = min(block.joined_at for block in blocks[first + 1 : last + 1])
    while first and blocks[first].joined_at >= ancestor_depth:
        first -= 1
    while last + 1 < len(blocks) and blocks[last + 1].joined_at >= ancestor_depth:
        last += 1
    return range(first, last + 1)


def _iter_blocks(html: str) -> Iterator[TextBlock]:
    ancestor_depth = 0
    for fragments, min_depth in _iter_block_fragments(html):
        ancestor_depth = min(ancestor_depth, min_depth)
        if block := _build_block(fragments):
            yield TextBlock(*block, ancestor_depth)
            ancestor_depth = block[1].depth


def _build_block(
    fragments: list[tuple[str, ElementContext]],
) -> tuple[str, ElementContext] | None:
    """Merge fragments into a block's text and context, dropping inline boilerplate."""
    min_boilerplate_depth = min(
        (context.furniture for text, context in fragments if text.strip()), default=None
    )
    if min_boilerplate_depth is None:
        return None
    fragments = [
        (text, context)
        for text, context in fragments
        if context.furniture <= min_boilerplate_depth
    ]
    visible = [
        (len(text.strip()), context) for text, context in fragments if text.strip()
    ]
    link_density = sum(length for length, context in visible if context.link) / sum(
        length for length, _ in visible
    )
    return " ".join("".join(text for text, _ in fragments).split()), visible[0][
        1
    ]._replace(link=link_density >= MENU_LINK_DENSITY)


def _iter_block_fragments(
    html: str,
) -> Iterator[tuple[list[tuple[str, ElementContext]], int]]:
    """Yield each block's text fragments and the minimum nesting depth since the previous block."""
    stack, open_counts, fragments, pos, min_depth = (
        [ElementContext()],
        Counter(),
        [],
        0,
        0,
    )

    def close_element(name: str) -> None:
        nonlocal min_depth
        while open_counts[name]:
            closed_name = stack.pop().name
            min_depth = min(min_depth, stack[-1].depth)
            open_counts[closed_name] -= 1
            if closed_name == name:
                return

    while tag := MARKUP_PATTERN.search(html, pos):
        if tag.start() > pos:
            fragments.append((_decode_entities(html[pos : tag.start()]), stack[-1]))
        pos = tag.end()
        closing, name, attributes = tag.groups("")
        name = name.lower()
        if name in BLOCK_TAGS and fragments:
            yield fragments, min_depth
            fragments, min_depth = [], stack[-1].depth
        if closing:
            close_element(name)
        elif name in RAW_TEXT_TAGS:
            pos = RAW_TEXT_END_PATTERNS[name].search(html, pos).end()
        elif (
            name
            and name not in VOID_TAGS
            and not (attributes.endswith("/") and name != "a")
        ):
            if name in BLOCK_TAGS:
                close_element("p")
            if stack[-1].name in IMPLICIT_END_TAGS.get(name, ()):
                close_element(stack[-1].name)
            stack.append(_build_child_context(stack[-1], name, attributes, pos))
            open_counts[name] += 1
    yield [*fragments, (_decode_entities(html[pos:]), stack[-1])], min_depth


def _decode_entities(text: str) -> str:
    # int() rejects thousands of digits, so truncate numeric references. Eight significant digits are already out of range.
    return (
        unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))
        if "&" in text
        else text
    )


def _build_child_context(
    parent: ElementContext, name: str, attributes: str, offset: int
) -> ElementContext:
    """Derive an element's context from its parent, tag name and attributes."""
    attrs = {
        key: "".join(value)
        for key, *value in ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    is_main = name == "main" or attrs.get("role") == "main"
    is_article = is_main or name == "article" or attrs.get("itemprop") == "articlebody"
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    strong_keywords, weak_keywords = (
        (set(), set())
        if is_main or name in ("html", "body")
        else _extract_boilerplate_labels(attrs)
    )
    if parent.article:
        strong_keywords.discard("header")
    is_boilerplate = (
        name in BOILERPLATE_TAGS
        or is_hidden
        or (name == "header" and not parent.article)
    )
    has_boilerplate_label = bool(strong_keywords) and (
        name in BLOCK_TAGS or not parent.prose
    )
    return ElementContext(
        name,
        slot=(
            crc32(
                " ".join([name, *sorted(strong_keywords | weak_keywords)]).encode(),
                parent.slot,
            )
            if name in BLOCK_TAGS
            else parent.slot
        ),
        depth=parent.depth + 1,
        furniture=parent.furniture * (not is_main)
        + bool(is_boilerplate or has_boilerplate_label),
        labelled=(
            None
            if is_boilerplate or is_main
            else (
                (offset, strong_keywords <= FRAME_WORDS)
                if has_boilerplate_label
                else parent.labelled
            )
        ),
        suspect=not is_article
        and (parent.suspect or (bool(weak_keywords) and name in BLOCK_TAGS)),
        article=(*parent.article, offset)[:2] if is_article else parent.article,
        headline=parent.headline or name == "h1",
        prose=parent.prose or name in PROSE_TAGS,
        link=parent.link or (name == "a" and "href" in attrs),
    )


def _extract_boilerplate_labels(attrs: dict[str, str]) -> tuple[set[str], set[str]]:
    """Return the strong and weak boilerplate keywords in an element's class, id and role.

    Strong keywords come from labels whose other words are all neutral, and weak ones from classes
    that mix in unrelated words. IDs with unrelated words are ignored, since they are only anchors.
    """
    strong_keywords, weak_keywords = set(), set()
    for key in attrs.keys() & {"class", "id", "role"}:
        for words in (re.findall("[a-z]+", label) for label in attrs[key].split()):
            keywords = {
                word for word in words if word in BOILERPLATE_WORDS or word == "header"
            }
            if keywords and words[0] not in LAYOUT_WORDS:
                if NEUTRAL_WORDS.issuperset(set(words) - keywords):
                    strong_keywords |= keywords
                elif key == "class":
                    weak_keywords |= keywords - FRAME_WORDS
    return strong_keywords, weak_keywords
