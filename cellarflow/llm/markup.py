"""Parse a page's HTML into a tree of containers and their text blocks.

No visible text is discarded here. Tags and names only set a container's boilerplate level; main content
selection and boilerplate removal happen downstream. The parser is lenient and runs in linear time:
unmatched end tags are skipped, and unclosed elements are closed with their parent.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

# Boilerplate levels, in increasing order: no signal; named partly like page layout; named partly like unrelated content;
# named as a sidebar, which may also match a wrapper like sidebar-right; explicitly marked as non-article content.
PLAIN, LAYOUT, FOREIGN, SIDE_COLUMN, DECLARED = range(5)

_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>])[^>]*+(?:(?<=/)>|.*?(?:</(?P=raw)\s*>|\Z))
      | (?P<closes>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
      | [!?][^>]*+>?
    )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RELEVANT_ATTRIBUTE = re.compile(
    "class|id|role|style|itemprop|aria-label", re.IGNORECASE
)
_OVERLONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_WORD_CHARACTER = re.compile(r"\w")
_HIDING_STYLE = re.compile(
    r"(?:^|;)\s*+(?:display\s*+:\s*+none|visibility\s*+:\s*+hidden)", re.IGNORECASE
)

# HTML elements grouped by their effect on text extraction.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())
_CONTAINER_TAGS = frozenset("article center div main section td".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_STRUCTURAL_TAGS = _CONTAINER_TAGS | _BOILERPLATE_TAGS | {"form"}
_GROUPING_TAGS = _STRUCTURAL_TAGS | frozenset(
    "details dl fieldset figure li ol p table ul".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
_BLOCK_TAGS = (
    _GROUPING_TAGS
    | HEADINGS
    | frozenset(
        "address blockquote br caption dd dt figcaption hr pre summary th tr".split()
    )
)
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}

# ARIA roles of controls and overlays.
_CONTROL_ROLES = frozenset("alertdialog dialog menubar search toolbar".split())

# Keywords matched in a class, id, role or label.
_SIDEBAR_WORDS = frozenset("menu nav navigation sidebar".split())
_LAYOUT_WORDS = _SIDEBAR_WORDS | frozenset("footer header navbar widget".split())
_ADVERT_WORDS = frozenset("ad ads adsbygoogle advert adverts advertisement".split())
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    "alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus"
    " masthead modal newsletter notice pagination popup promo related relatedposts replies share sharing social"
    " sponsor sponsored subscribe".split()
)
_ARTICLE_WORDS = frozenset("article content entry post story".split())
# These can also be the prefix of a topic name, such as share-price or cookie-recipe.
_AMBIGUOUS_WORDS = frozenset("cookie cookies menu related share social".split())
# Words that do not change a name's meaning, as in comment-list or site-footer.
_GENERIC_WORDS = frozenset(
    "area articles bar block bottom box buttons container icons info items left links list media message posts right"
    " section site slot stories this thread tools top".split()
)
_WRAPPER_WORDS = frozenset(["widget", "wrap", "wrapper"])
# Keywords that do not indicate boilerplate inside these elements, which can have such parts of their own.
_CONTENT_PARTS_BY_TAG = {
    "article": ("header", "widget"),
    "main": ("header",),
    "section": ("header",),
}
# Class names that describe a state or topic, such as has-sidebar or comments-open, rather than the element's purpose.
_MODIFIER_CLASS = re.compile(
    "(?:has|no|with|is|tag|category)-.*|.*-(?:open|closed|enabled|disabled|free)"
)


@dataclass(slots=True, eq=False)
class Container:
    """An element that may be main content or boilerplate. ``article`` is its closest article element, including itself.

    ``name`` is the tag and classes with digits removed. ``exact_name`` keeps digits and the id to distinguish siblings.
    """

    parent: "Container | None" = None
    tag: str = ""
    name: str = ""
    exact_name: str = ""
    suspicion: int = PLAIN
    article: "Container | None" = None
    own_parts: frozenset[str] = frozenset()
    has_title: bool = False


class TextBlock(NamedTuple):
    """A run of text and its block tag. ``n_prose`` is the non-link text length, or 0 if that has no word characters."""

    container: Container
    tag: str
    text: str
    n_prose: int
    n_links: int


class _Element(NamedTuple):
    tag: str
    block_tag: str
    container: Container
    is_unseen: bool


def parse_page(page: str) -> tuple[str, list[Container], list[TextBlock]]:
    """Return a page's title, containers and non-empty blocks in document order. The first container is the page root."""
    parser, position, title = _PageParser(), 0, ""
    for match in _MARKUP.finditer(page):
        if match.start() > position:
            parser.add_text(page[position : match.start()])
        position = match.end()
        if match["closes"]:
            parser.close(match["tag"].lower())
        elif match["tag"]:
            parser.open(match["tag"].lower(), match["attributes"])
        elif not title and (match["raw"] or "").lower() == "title":
            title = " ".join(
                _decode_entities(match[0].partition(">")[2].rpartition("<")[0]).split()
            )
    parser.add_text(page[position:])
    parser.end_block()
    return title, parser.containers, parser.blocks


class _PageParser:
    def __init__(self):
        self.containers, self.blocks = [Container()], []
        self._stack = [_Element("", "", self.containers[0], False)]
        self._n_open = Counter()
        self._texts = []
        self._unlinked = []
        self._n_links = 0

    def add_text(self, text: str) -> None:
        if not self._stack[-1].is_unseen:
            self._texts.append(_decode_entities(text))
            if not self._n_open["a"]:
                self._unlinked.append(self._texts[-1])

    def end_block(self) -> None:
        if self._texts and (text := " ".join("".join(self._texts).split())):
            prose = (
                text
                if len(self._unlinked) == len(self._texts)
                else " ".join("".join(self._unlinked).split())
            )
            n_prose = len(prose) if _WORD_CHARACTER.search(prose) else 0
            element = self._stack[-1]
            self.blocks.append(
                TextBlock(
                    element.container, element.block_tag, text, n_prose, self._n_links
                )
            )
        self._texts, self._unlinked, self._n_links = [], [], 0

    def open(self, tag: str, raw_attrs: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            if self._stack[-1].block_tag == "p" and tag != "br":
                self.close("p")
            if self._stack[-1].block_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.close(self._stack[-1].block_tag)
        if (
            tag in _VOID_TAGS
            or tag in _DOCUMENT_TAGS
            or (_is_self_closing(raw_attrs) and tag != "a")
        ):
            return
        _, block_tag, container, is_hidden = self._stack[-1]
        matches = (
            _ATTRIBUTE.findall(raw_attrs)
            if _RELEVANT_ATTRIBUTE.search(raw_attrs)
            else ()
        )
        attrs = {name.lower(): "".join(value) for name, *value in matches}
        is_hidden = (
            is_hidden
            or tag in _NON_TEXT_TAGS
            or (bool(attrs) and _is_hidden_or_ad(tag, attrs))
        )
        is_plain_text = self._n_open["pre"] or (
            tag == "footer" and block_tag in ("blockquote", "figure")
        )
        if (
            tag in (_GROUPING_TAGS if attrs else _STRUCTURAL_TAGS)
            and not is_hidden
            and not is_plain_text
        ):
            container = self._enter(container, tag, attrs)
        if tag == "h1":
            container.has_title = True
            if container.article:
                container.article.exact_name = (
                    container.article.exact_name.removesuffix(":titled") + ":titled"
                )
        self._stack.append(
            _Element(
                tag, tag if tag in _BLOCK_TAGS else block_tag, container, is_hidden
            )
        )
        self._n_open[tag] += 1
        self._n_links += tag == "a" and not is_hidden

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        # A misplaced inline end tag does not close the block elements opened inside it.
        while self._n_open[tag] and (
            tag in _BLOCK_TAGS
            or tag in _NON_TEXT_TAGS
            or self._stack[-1].tag not in _BLOCK_TAGS
        ):
            closed_tag = self._stack.pop().tag
            self._n_open[closed_tag] -= 1
            if closed_tag == tag:
                break

    def _enter(self, parent: Container, tag: str, attrs: dict[str, str]) -> Container:
        """Create a container for an element, or return ``parent`` for an ordinary paragraph, list or similar element."""
        classes = sorted(
            {
                name
                for name in attrs.get("class", "").split()
                if not _MODIFIER_CLASS.fullmatch(name)
            }
        )
        boilerplate_level = _classify_boilerplate(tag, classes, attrs, parent)
        if tag not in _CONTAINER_TAGS and not boilerplate_level:
            return parent
        normalized_classes = sorted(
            {re.sub(r"[\W\d_]+", "-", name.lower()).strip("-") for name in classes}
            - {""}
        )
        # A section's id is its heading anchor, not part of the template.
        id_suffix = f"#{attrs['id']}" if attrs.get("id") and tag != "section" else ""
        names = (
            ".".join([tag, *normalized_classes]),
            ".".join([tag, *classes]) + id_suffix,
        )
        tag = attrs["role"] if attrs.get("role") in ("article", "main") else tag
        content_parts = parent.own_parts.union(
            _CONTENT_PARTS_BY_TAG.get(tag, ()),
            ["widget"] if "widget" in names[0] else [],
        )
        container = Container(
            parent, tag, *names, boilerplate_level, parent.article, content_parts
        )
        if tag == "article":
            container.article = container
        self.containers.append(container)
        return container


def _decode_entities(text: str) -> str:
    return (
        html.unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
    )


def _is_self_closing(raw_attrs: str) -> bool:
    """Check whether a tag ends in a slash that is not part of an unquoted value such as ``data-url=/news/``."""
    return raw_attrs.endswith("/") and (
        raw_attrs.endswith(('"/', "'/")) or "=" not in raw_attrs.split()[-1]
    )


def _is_hidden_or_ad(tag: str, attrs: dict[str, str]) -> bool:
    """Check whether an element is hidden, or is a non-container with a class that exactly matches an ad keyword."""
    is_hidden = "hidden" in attrs or bool(_HIDING_STYLE.search(attrs.get("style", "")))
    return is_hidden or (
        tag not in _GROUPING_TAGS
        and not _ADVERT_WORDS.isdisjoint(attrs.get("class", "").split())
    )


def _classify_boilerplate(
    tag: str, classes: list[str], attrs: dict[str, str], parent: Container
) -> int:
    if (tag in _BOILERPLATE_TAGS and tag != "header") or attrs.get(
        "role"
    ) in _CONTROL_ROLES:
        return DECLARED
    if tag == "td" and parent.article:
        return PLAIN
    is_part_of_article = parent.article is not None or (
        parent.has_title and parent.parent is not None
    )

    def classify_name(name: str) -> int:
        words = [word.lower() for word in _NAME_WORD.findall(name)]
        has_article_context = is_part_of_article or not _ARTICLE_WORDS.isdisjoint(words)
        keywords = {
            word
            for word in words
            if word in _BOILERPLATE_WORDS or word in _LAYOUT_WORDS
        }
        keywords = keywords.difference(
            _CONTENT_PARTS_BY_TAG["article"]
            if has_article_context
            else parent.own_parts
        )
        other_words = [
            word
            for word in words
            if word not in keywords and word not in _GENERIC_WORDS
        ]
        if keywords - {"widget"} and not other_words:
            return SIDE_COLUMN if keywords <= _SIDEBAR_WORDS else DECLARED
        is_topic_name = other_words[-1:] == words[-1:] and (
            _ARTICLE_WORDS | _WRAPPER_WORDS
        ).isdisjoint(words[-1:])
        if not keywords or (is_topic_name and keywords <= _AMBIGUOUS_WORDS):
            return PLAIN
        return FOREIGN if keywords & _BOILERPLATE_WORDS else LAYOUT

    if tag == "header":
        return DECLARED if classify_name(" ".join([*classes, tag])) else PLAIN
    boilerplate_level = max(map(classify_name, classes), default=PLAIN)
    if "id" in attrs or "role" in attrs:
        # Within an article, an id like ad-hoc-methods is far more often an anchor than a description.
        element_id = attrs.get("id", "")
        id_level = classify_name(element_id)
        last_word = "".join(_NAME_WORD.findall(element_id)[-1:]).lower()
        is_anchor = (
            id_level < SIDE_COLUMN
            and last_word not in _BOILERPLATE_WORDS
            and (is_part_of_article or tag == "section")
        )
        boilerplate_level = max(
            boilerplate_level,
            PLAIN if is_anchor else id_level,
            classify_name(attrs.get("role", "")),
        )
    # Labels are free text, so they count only if the whole label indicates boilerplate, e.g. Comments or Advertisement.
    label_levels = (
        classify_name(attrs[name])
        for name in ("itemprop", "aria-label")
        if name in attrs
    )
    boilerplate_level = max(
        [boilerplate_level, *(level for level in label_levels if level >= SIDE_COLUMN)]
    )
    if _ARTICLE_WORDS.intersection(classes):
        boilerplate_level = min(boilerplate_level, FOREIGN)
    return max(boilerplate_level, LAYOUT) if tag == "form" else boilerplate_level
