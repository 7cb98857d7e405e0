"""Split an HTML page into text blocks and extract features from each block's enclosing markup."""

import html
import re
from collections import Counter
from typing import NamedTuple

# Matches a comment, raw text element, tag or declaration. Each may be truncated by the end of the
# page, and none backtracks, so malformed pages also parse in linear time.
_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
    | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
    | (/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
    | [!?/][^>]*+>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Class names that describe a state or topic rather than the element's role.
_MODIFIER = re.compile(r"(?<!\S)(?:has|is|no|with|tag|category)[-_]\S*")
# Character references over eight digits are invalid anyway, and Python rejects very long integers.
_LONG_NUMBER = re.compile(r"&#0*(\d{1,8})\d*")

_HEADINGS = {f"h{level}" for level in range(1, 7)}
PROSE_TAGS = _HEADINGS | {"p", "pre", "blockquote"}
_BLOCK_TAGS = PROSE_TAGS | set(
    "address article aside body br caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form header hgroup hr html legend li main menu nav ol section summary table "
    "tbody td tfoot th thead tr ul".split()
)
_CONTAINER_TAGS = set("article body div main section td".split())
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)

# Maps elements with optional end tags to the start tags that implicitly close them.
_ENDED_BY = {"p": _BLOCK_TAGS - {"br"}, "li": {"li"}, "tr": {"tr"}}
_ENDED_BY |= dict.fromkeys(("dd", "dt"), {"dd", "dt"})
_ENDED_BY |= dict.fromkeys(("td", "th"), {"td", "th", "tr"})

# Tags, roles and class/id keywords that indicate boilerplate. An article inside a form or header
# still counts as an article, since entire pages are sometimes wrapped in those elements.
_BOILERPLATE_NAMES = set(
    "ad ads adsbygoogle advert adverts advertisement advertising alert aside banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright "
    "dialog disclaimer discussion disqus foot footer gdpr login masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo recommended related replies reply "
    "respond search share sharing side sidebar signup social sponsor sponsored subscribe teaser "
    "toolbar topbar widget".split()
)
_WRAPPERS = {"form", "header"}
_ARTICLE_NAMES = {"article", "entry", "post", "story"}
_MAIN_CONTENT_NAMES = {"content", "main"}


class Block(NamedTuple):
    """Text between two block-level tags. The `*_share` fields are fractions of its characters."""

    text: str
    tag: str
    link_share: float
    furniture_share: float
    # 2 inside an element marked as an article, else 1 inside one marked as main content, else 0.
    mark: int
    # DOM distance from the previous block, and index of the previous sibling block (-1 if none).
    distance: int
    sibling: int
    # Whether the block is in the innermost container with over two thirds of the page's plain text.
    in_core: bool = False


BLOCK_SCHEMA = (
    "text string, tag string, link_share double, furniture_share double, mark int, distance int, "
    "sibling int, in_core boolean"
)


class _Scope(NamedTuple):
    """Properties that text inherits from its enclosing element and that element's ancestors."""

    is_invisible: bool = False
    is_link: bool = False
    is_furniture: bool = False
    is_wrapped: bool = False
    mark: int = 0

    def inside(self, tag: str, attribute_text: str) -> "_Scope":
        matches = (
            _ATTRIBUTE.findall(attribute_text) if tag not in ("html", "body") else []
        )
        attributes = {name.lower(): "".join(value) for name, *value in matches}
        names = " ".join(
            attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
        )
        words = {word.lower() for word in _NAME_WORD.findall(_MODIFIER.sub("", names))}
        is_main = tag == "main" or attributes.get("role") == "main"
        is_named_article = tag == "article" and bool(words & _ARTICLE_NAMES)
        words.add(tag)
        content_level = (
            2 if words & _ARTICLE_NAMES else 1 if words & _MAIN_CONTENT_NAMES else 0
        )
        is_invisible = (
            tag in _INVISIBLE_TAGS
            or "hidden" in attributes
            or bool(_INVISIBLE_STYLE.search(attributes.get("style", "")))
        )
        is_boilerplate = bool(words & _BOILERPLATE_NAMES) and not is_named_article
        overrides_wrapper = content_level > 0 or (tag == "h1" and self.mark > 0)
        return _Scope(
            self.is_invisible or is_invisible,
            self.is_link or (tag == "a" and "href" in attributes),
            (self.is_furniture or is_boilerplate) and not is_main,
            (self.is_wrapped and not overrides_wrapper)
            or bool(words & _WRAPPERS and tag != "h1"),
            max(self.mark, content_level),
        )


class _OpenElement:
    """An open block-level element."""

    def __init__(self, tag: str, depth: int, first_block: int) -> None:
        self.tag = tag
        self.depth = depth
        self.first_block = first_block
        self.last_child_block = -1


class _PageParser:
    """Tracks open elements and collects text blocks, tolerating malformed HTML like a browser."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.containers: list[range] = []
        self._open = [("", _Scope())]
        self._open_tags: Counter[str] = Counter()
        self._boxes = [_OpenElement("", 0, 0), _OpenElement("", 0, 0)]
        self._runs: list[tuple[str, _Scope]] = []
        self._last_depth = self._shared_depth = len(self._boxes)

    def add_text(self, text: str) -> None:
        scope = self._open[-1][1]
        if text and not scope.is_invisible:
            self._runs.append((html.unescape(_LONG_NUMBER.sub(r"&#\1", text)), scope))

    def start(self, tag: str, attributes: str) -> None:
        while tag in _ENDED_BY.get(self._boxes[-1].tag, ()):
            self.close_from(self._boxes[-1].depth)
        if tag in _BLOCK_TAGS:
            self.end_block()
        if tag in _VOID_TAGS or (tag in _INVISIBLE_TAGS and attributes.endswith("/")):
            return
        if tag in _BLOCK_TAGS:
            self._boxes.append(_OpenElement(tag, len(self._open), len(self.blocks)))
        self._open.append((tag, self._open[-1][1].inside(tag, attributes)))
        self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        target_count = self._open_tags[tag] - 1
        while self._open_tags[tag] > target_count >= 0:
            self.close_from(len(self._open) - 1)

    def close_from(self, depth: int) -> None:
        while self._boxes[-1].depth >= depth:
            self.end_block()
            element = self._boxes.pop()
            self._shared_depth = min(self._shared_depth, len(self._boxes))
            if element.tag in _CONTAINER_TAGS:
                self.containers.append(range(element.first_block, len(self.blocks)))
        while len(self._open) > depth:
            self._open_tags[self._open.pop()[0]] -= 1

    def end_block(self) -> None:
        runs, self._runs = self._runs, []
        text = " ".join("".join([run for run, _ in runs]).split())
        if not text:
            return
        total_chars = link_chars = boilerplate_chars = 0
        for run, scope in runs:
            length = len(run.strip())
            total_chars += length
            link_chars += length * scope.is_link
            boilerplate_chars += length * (scope.is_furniture or scope.is_wrapped)
        parent, element = self._boxes[-2:]
        content_level = self._open[element.depth][1].mark
        distance = self._last_depth + len(self._boxes) - 2 * self._shared_depth
        sibling, parent.last_child_block = parent.last_child_block, len(self.blocks)
        self._last_depth = self._shared_depth = len(self._boxes)
        ratios = link_chars / total_chars, boilerplate_chars / total_chars
        self.blocks.append(
            Block(text, element.tag, *ratios, content_level, distance, sibling)
        )


def extract_blocks(markup: str) -> list[Block]:
    """Extract visible text blocks in order, decoding HTML entities and collapsing whitespace."""
    parser, position = _PageParser(), 0
    for match in _MARKUP.finditer(markup):
        parser.add_text(markup[position : match.start()])
        position = match.end()
        _, is_end_tag, tag, attributes = match.groups()
        if is_end_tag:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
    parser.add_text(markup[position:])
    parser.close_from(1)
    parser.end_block()

    prefix_sums = [0.0]
    for block in parser.blocks:
        plain_text_ratio = 1 - max(block.link_share, block.furniture_share)
        prefix_sums.append(prefix_sums[-1] + len(block.text) * plain_text_ratio)
    candidates = (
        c
        for c in parser.containers
        if prefix_sums[c.stop] - prefix_sums[c.start] > prefix_sums[-1] * 2 / 3
    )
    main_container = next(candidates, range(len(parser.blocks)))
    return [
        Block(*block[:-1], i in main_container) for i, block in enumerate(parser.blocks)
    ]
