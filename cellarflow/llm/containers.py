"""Group a page's containers by normalized DOM path and score them as main content candidates."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, takewhile

import xxhash

from cellarflow.llm.markup import (
    DECLARED,
    FOREIGN,
    HEADINGS,
    LAYOUT,
    PLAIN,
    SIDE_COLUMN,
    TextBlock,
    Container,
    parse_page,
)

# A path inherits a pure wrapper's base score if it holds this fraction of the prose. It can win with less if its tag
# marks it as the article, or if it is the innermost path with both a title and a third of the prose.
_NARROWING_SHARE = 0.8
_TITLED_SHARE = 1 / 3
_TITLE_GAIN = 3.0
_TAG_BOOSTS = {"article": 6.0, "main": 2.5}
# Score multipliers per boilerplate level: with a title, with a weaker article signal, and with neither.
_CONTENT_WEIGHTS = {
    PLAIN: (1, 1, 1),
    LAYOUT: (0.25, 0.25, 0.05),
    FOREIGN: (0.25, 0.02, 0),
    SIDE_COLUMN: (0.05, 0.02, 0),
}
_DECLARED_BOILERPLATE_WEIGHT = 0.01
# Minimum number of consecutive links, with no words between them, to count as a menu.
_MIN_MENU_LINKS = 3


@dataclass(slots=True, eq=False)
class Path:
    """A group of containers with the same sequence of names from the root. ``key`` is a rolling hash of those names.

    Like the extracted text, the counts exclude nested paths flagged as boilerplate.
    """

    parent: "Path | None"
    first: Container
    name: str
    key: int
    n_blocks: int = 0
    n_prose: int = 0
    has_own_prose: bool = False
    n_titles: int = 0
    n_headings: int = 0

    def __str__(self) -> str:
        names, path = [], self
        while path:
            names.append(path.name)
            path = path.parent
        return "/".join(reversed(names)) + "/"


class Page:
    """A parsed page and its paths. Time and memory are linear in the HTML size, regardless of nesting depth."""

    def __init__(self, html: str):
        self._title, containers, self._blocks = parse_page(html)
        self._path_of = _build_paths(containers)
        self.paths = {path.key: path for path in self._path_of.values()}
        for block in self._blocks:
            path = self._path_of[block.container]
            path.n_blocks += 1
            path.n_prose += block.n_prose
            path.has_own_prose |= block.n_prose > 0
            path.n_titles += block.tag == "h1"
            path.n_headings += block.tag in HEADINGS
        for path in reversed(self.paths.values()):
            if path.parent and not path.first.suspicion:
                path.parent.n_blocks += path.n_blocks
                path.parent.n_prose += path.n_prose
                path.parent.has_own_prose |= (
                    path.n_prose > 0 and path.n_headings == path.n_blocks
                )
                path.parent.n_titles += path.n_titles
                path.parent.n_headings += path.n_headings

    def candidates(self) -> list[int]:
        """Return the keys of all paths that contain text, including likely boilerplate."""
        return [key for key, path in self.paths.items() if path.n_blocks]

    def own_choice(self) -> Path | None:
        """Return the highest-scoring path (the innermost on ties), or None if the page has only boilerplate."""
        scored = [
            (score, idx, path)
            for idx, (path, score) in enumerate(self._scores())
            if score and path.n_blocks
        ]
        return max(scored)[2] if scored else None

    def text_under(self, content_path: Path) -> str:
        """Return a path's text, one block per line, excluding nested boilerplate and prepending any headline above it."""
        included_paths = {content_path}
        for path in self.paths.values():
            if path.parent in included_paths and not path.first.suspicion:
                included_paths.add(path)
        blocks = [
            block
            for block in self._blocks
            if self._path_of[block.container] in included_paths
        ]
        headline = (
            self._headline_above(blocks[0])
            if blocks and not content_path.n_titles
            else []
        )
        body = _drop_menu_blocks(blocks, is_whole_page=content_path.parent is None)
        return "\n".join(block.text for block in (*headline, *body))

    def _headline_above(self, first_block: TextBlock) -> list[TextBlock]:
        """Return the last non-boilerplate block before ``first_block`` if it is the article's ``<h1>``.

        The site name is often an ``<h1>`` too, so a headline must also be a prefix of the page title.
        """
        if first_block.tag in HEADINGS:
            return []
        content_paths = {None}
        for path in self.paths.values():
            if path.parent in content_paths and not path.first.suspicion:
                content_paths.add(path)
        preceding = takewhile(lambda block: block is not first_block, self._blocks)
        last = [
            block
            for block in preceding
            if self._path_of[block.container] in content_paths
        ][-1:]
        return [
            block
            for block in last
            if block.tag == "h1"
            and block.n_prose
            and self._title.startswith(block.text)
        ]

    def _scores(self) -> Iterator[tuple[Path, float]]:
        """Score each path by its own or inherited prose length. Its region is the nearest boilerplate path or the page."""
        regions = {}
        base_scores = {}
        boilerplate_levels = {None: PLAIN}
        for path in self.paths.values():
            region = regions[path] = (
                path
                if path.first.suspicion or not path.parent
                else regions[path.parent]
            )
            is_wrapped = region is not path and not (
                path.parent.parent and path.parent.has_own_prose
            )
            inherited = base_scores[path.parent] if is_wrapped else path.n_prose
            base_scores[path] = (
                inherited
                if path.n_prose >= _NARROWING_SHARE * inherited
                else path.n_prose
            )
            if (
                path.first.tag == "article"
                and path.n_titles == region.n_titles == 1 < path.n_blocks
            ):
                base_scores[path] = region.n_prose
            level = max(boilerplate_levels[path.parent], path.first.suspicion)
            boilerplate_levels[path] = (
                min(level, LAYOUT) if path.first.tag == "main" else level
            )

        titled = {
            path
            for path in regions
            if path.n_titles and path.n_prose >= _TITLED_SHARE * regions[path].n_prose
        }
        innermost_titled = titled - {path.parent for path in titled}
        for path, base_score in base_scores.items():
            title_gain = _TITLE_GAIN if path.parent and path in innermost_titled else 1
            yield path, (base_score + 1) * title_gain * _TAG_BOOSTS.get(
                path.first.tag, 1
            ) * _get_content_weight(path, boilerplate_levels[path])


def _build_paths(containers: Sequence[Container]) -> dict[Container, Path]:
    """Map containers to paths, keeping numbers and ids only where they distinguish siblings (col-8 vs. col-4)."""
    variants = defaultdict(set)
    for container in containers:
        variants[container.parent, container.name, container.suspicion].add(
            container.exact_name
        )
    path_by_container, path_by_key = {}, {}
    for container in containers:
        parent = path_by_container.get(container.parent)
        is_ambiguous = (
            len(variants[container.parent, container.name, container.suspicion]) > 1
        )
        name = container.exact_name if is_ambiguous else container.name
        key = (
            xxhash.xxh64_intdigest(
                f"{container.suspicion}{name}".encode(), parent.key if parent else 0
            )
            >> 1
        )
        path_by_container[container] = path_by_key.setdefault(
            key, Path(parent, container, name, key)
        )
    return path_by_container


def _get_content_weight(path: Path, boilerplate_level: int) -> float:
    tag = path.first.tag
    if boilerplate_level == DECLARED:
        return _DECLARED_BOILERPLATE_WEIGHT if tag == "article" and path.n_titles else 0
    title_weight, signal_weight, default_weight = _CONTENT_WEIGHTS[boilerplate_level]
    if path.n_titles:
        return title_weight
    return (
        signal_weight
        if path.n_headings or tag in _TAG_BOOSTS
        else 0 if tag == "form" else default_weight
    )


def _drop_menu_blocks(
    blocks: Sequence[TextBlock], is_whole_page: bool
) -> Iterator[TextBlock]:
    """Drop link-only menus before the text, or anywhere on a page without containers, unless a line introduces them."""
    previous = None
    for is_link_only, run in groupby(
        blocks, lambda block: block.n_links > 0 and not block.n_prose
    ):
        run = list(run)
        has_lead_in = previous is not None and (
            previous.tag in HEADINGS or previous.text.endswith(":") or not is_whole_page
        )
        is_menu = (
            is_link_only and sum(block.n_links for block in run) >= _MIN_MENU_LINKS
        )
        if not is_menu or has_lead_in or run[0].container.article:
            yield from run
            previous = run[-1]
