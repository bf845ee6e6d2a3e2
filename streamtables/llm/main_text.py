"""Extract the main text of web pages using tag-path ratios.

Blocks with the same role in a page share a root-to-leaf tag path, and article paths contain long,
punctuated text (Wu, Li, Hu and Wu, "Web news extraction via path ratios", CIKM 2013). Each path's
length and punctuation ratios are combined into one score. Smoothing propagates that score to
related paths to retain the article's headings and lists, and paths are then filtered by threshold.
"""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

from streamtables.llm.arrays import to_python_strings
from streamtables.llm.frames import with_computed_columns
from streamtables.llm.markup import HEADINGS, TEXT_STRUCTURE, Block, Element, parse_page

THRESHOLD = 0.6

# Tags and class, id or role keywords that mark the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    """alert aside banner breadcrumb breadcrumbs comment comments complementary consent contentinfo
    cookie cookies copyright dialog disclaimer discussion foot footer header login masthead menu
    modal nav navbar navigation newsletter notice overlay pager pagination popular popup rail
    recommended related replies reply respond responses search share sharing side sidebar signup
    social subscribe tags toolbar topbar trending widget""".split()
)
# Keywords that mark boilerplate even in a custom tag or heading, and keywords for teaser lists.
_STRONG_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    """comment comments consent cookie discussion footer navbar newsletter notice replies reply
    responses sidebar subscribe""".split()
)
_TEASER_WORDS = frozenset(
    "articles content links news pages posts reading stories this".split()
)
_ARTICLE_WORDS = frozenset("article content entry main post story".split())
_ARTICLE_TAGS = ("article", "main")
_PUNCTUATION = ".,;:!?。，、；：！？।،"
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Names that do not describe an element's role: generated names and modifiers like "has-sidebar".
_UNINFORMATIVE_NAME = re.compile(
    r"\d[a-z]\w*$|(?:^|[-_])(?:has|with|no|tag|category)[-_]"
)
_NUMBER = re.compile(r"[-_]\d+\b")

_ARTICLE_WEIGHT = 8.0
_MIN_ARTICLE_SHARE = 0.15
_MIN_WRAPPER_SHARE = 0.4
_MAX_FORM_CHARACTERS = 400
_POST_WEIGHT = 0.1
_MAX_SIGNATURE_CHARACTERS = 40
_ACROSS_CONTAINERS, _WITHIN_ARTICLE = 0.2, 0.9


def extract_main_text(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Replace `html` with `text`: the article's blocks in page order, one per line.

    Character references are decoded and whitespace within a block is collapsed. Pages that are
    null, empty or contain only links and boilerplate yield "". Malformed HTML is parsed on a
    best-effort basis in linear time. Rows are processed independently, so duplicates are preserved
    and empty input gives empty output. Other columns pass through, except that an existing `text`
    is overwritten.
    """

    def extract_batch(batch: pa.Array) -> dict[str, list[str]]:
        return {
            "text": [
                extract_page_text(html, threshold) for html in to_python_strings(batch)
            ]
        }

    return with_computed_columns(
        pages, "html", extract_batch, "text string", keep_input=False
    )


def extract_page_text(html: str, threshold: float = THRESHOLD) -> str:
    """Return the text of paths whose smoothed score reaches `threshold` times the best path's."""
    elements, blocks = parse_page(html, _is_insert)
    blocks = _remove_boilerplate(elements, blocks)
    paths, block_paths = _build_tag_paths(
        elements, blocks, _find_article_element(elements, blocks)
    )
    # A long comment thread can make a short article look too small, so retry without the posts.
    non_post_blocks = [
        block for block, path in zip(blocks, block_paths) if not path.in_post
    ]
    if len(non_post_blocks) < len(blocks) and (
        article := _find_article_element(elements, non_post_blocks)
    ):
        paths, block_paths = _build_tag_paths(elements, blocks, article)
    _smooth_scores(paths)
    min_score = threshold * max(paths, key=_Path.score).smoothed
    return "\n".join(
        block.text
        for block, path in zip(blocks, block_paths)
        if 0 < min_score <= path.smoothed
    )


@dataclass(eq=False)
class _Path:
    """A tag path from the root, with aggregate statistics for the blocks that end on it."""

    parent: "_Path | None"
    tag: str
    is_named: bool = False
    in_story: bool = False
    in_article: bool = False
    in_post: bool = False
    is_container: bool = False
    elements: int = 0
    blocks: int = 0
    characters: int = 0
    punctuation: int = 0
    holders: set[Element | None] = field(default_factory=set)
    smoothed: float = 0.0

    def score(self) -> float:
        """Score the path using a weighted geometric mean of its length and punctuation ratios.

        An article's paragraphs share one parent while each comment or teaser has its own, so length
        and punctuation are averaged per parent. Length per block distinguishes paragraphs from
        list items.
        """
        if not self.blocks:
            return 0.0
        avg_chars = self.characters / len(self.holders)
        avg_punct = self.punctuation / len(self.holders)
        base_score = (
            avg_chars**0.5
            * (self.characters / self.blocks) ** 0.25
            * (1 + avg_punct) ** 0.25
        )
        weight = (_ARTICLE_WEIGHT if self.in_story else 1) * (
            _POST_WEIGHT if self.in_post else 1
        )
        return weight * base_score

    def closeness(self) -> tuple[float, float]:
        """Return the weights for propagating scores up to the parent path and down from it."""
        if self.tag == "a" or (self.in_post and not self.parent.in_post):
            return 0.0, 0.0
        is_layout_cell = (
            self.tag == "td" and self.is_container and not self.parent.in_story
        )
        is_article_section = self.tag in ("section", "header") and self.parent.in_story
        if is_article_section or (self.tag in TEXT_STRUCTURE and not is_layout_cell):
            return 1.0, 1.0
        damping = _WITHIN_ARTICLE if self.parent.in_article else _ACROSS_CONTAINERS
        up_weight = 1.0 if self.elements > 1 or self.parent.in_story else damping
        return up_weight, damping if self.is_container else _ACROSS_CONTAINERS


def _build_tag_paths(
    elements: list[Element], blocks: list[Block], article: Element | None
) -> tuple[list[_Path], list[_Path]]:
    """Return all tag paths (parents first) and the path of each block.

    Each path segment is a tag and its names. Unnamed containers are distinguished by child tags.
    """
    children = defaultdict(list)
    for element in elements[1:]:
        children[element.parent].append(element.tag)
    root = _Path(None, "body")
    paths = {(): root}

    def get_or_create_path(
        parent: _Path,
        tag: str,
        names: str = "",
        structure: tuple = (),
        is_article: bool = False,
    ) -> _Path:
        key = parent, tag, names, structure, is_article
        if key not in paths:
            in_article = parent.in_article or (is_article and tag == "article")
            paths[key] = _Path(
                parent, tag, bool(names), parent.in_story or is_article, in_article
            )
        return paths[key]

    element_paths = {elements[0]: root}
    for element in elements[1:]:
        parent, names = element_paths[element.parent], _NUMBER.sub("", element.names)
        tag = "header" if "header" in _tokenize_names(element.names) else element.tag
        child_tags = [] if names or tag not in ("div", "td") else children[element]
        structure = frozenset(child_tags), len(child_tags) > 1
        element_paths[element] = get_or_create_path(
            parent, tag, names, structure, element is article
        )
        element_paths[element].elements += 1
        parent.is_container = True

    block_paths = []
    for element, text, link_chars in blocks:
        path = element_paths[element]
        if (
            link_chars > 0.8 * len(text)
            and element.tag != "p"
            and element.tag not in HEADINGS
        ):
            path = get_or_create_path(path, "a")
        else:
            path.blocks += 1
            path.characters += len(text) - link_chars
            path.punctuation += sum(map(text.count, _PUNCTUATION))
            path.holders.add(element.parent)
        block_paths.append(path)
    ordered_paths = list(paths.values())
    _mark_posts(ordered_paths)
    return ordered_paths, block_paths


def _mark_posts(paths: list[_Path]) -> None:
    """Flag comments and teasers: repeated containers that each have a short line, like a byline."""
    signature_counts = Counter()
    for path in reversed(paths):
        may_be_signature = path.tag not in TEXT_STRUCTURE or (
            path.tag == "p" and path.is_named
        )
        if (
            may_be_signature
            and path.characters <= _MAX_SIGNATURE_CHARACTERS * path.blocks
        ):
            signature_counts[path] = max(signature_counts[path], path.blocks)
        signature_counts[path.parent] = max(
            signature_counts[path.parent], signature_counts[path]
        )
    for path in paths[1:]:
        is_post = path.is_container and 2 <= path.elements <= signature_counts[path]
        path.in_post = path.parent.in_post or (is_post and path.tag != "section")


def _smooth_scores(paths: list[_Path]) -> None:
    """Set each path's smoothed score to the sum of all scores, damped along connecting edges."""
    for path in reversed(paths):
        path.smoothed += path.score()
        if path.parent:
            path.parent.smoothed += path.closeness()[0] * path.smoothed
    for path in paths[1:]:
        up_weight, down_weight = path.closeness()
        path.smoothed += down_weight * (
            path.parent.smoothed - up_weight * path.smoothed
        )


def _remove_boilerplate(elements: list[Element], blocks: list[Block]) -> list[Block]:
    """Drop blocks marked as boilerplate, keeping the headings in an article's header.

    Markers are ignored on a wrapper containing the headline and much of the page's prose, on a form
    that wraps the whole page, and when they come only from a section title.
    """
    prose_chars = _count_prose_chars(elements, blocks)
    anchors = _find_heading_anchors(blocks)
    headline_containers = {
        element for element in elements if element.tag in ("h1", "main")
    }
    for element in reversed(elements):
        if element in headline_containers:
            headline_containers.add(element.parent)

    boilerplate = set()
    header_elements = set()
    article_elements = set()
    for element in elements[1:]:
        words = set() if element in anchors else _tokenize_names(element.names)
        markers = (words & _BOILERPLATE_WORDS) | ({element.tag} & _BOILERPLATE_TAGS)
        if (
            element in headline_containers
            and prose_chars[element] > _MIN_WRAPPER_SHARE * prose_chars[elements[0]]
        ):
            markers &= {"header"} & {element.tag}
        if prose_chars[element] == prose_chars[elements[0]] > _MAX_FORM_CHARACTERS:
            markers.discard("form")
        if (
            element.tag in _ARTICLE_TAGS
            or words & _ARTICLE_WORDS
            or element.parent in article_elements
        ):
            article_elements.add(element)
        is_article_header = markers == {"header"} and element in article_elements
        if element.parent in boilerplate or (markers and not is_article_header):
            boilerplate.add(element)
        elif is_article_header or element.parent in header_elements:
            header_elements.add(element)
    boilerplate.update(
        element for element in header_elements if element.tag not in HEADINGS
    )
    return [block for block in blocks if block.element not in boilerplate]


def _is_insert(tag: str, names: str) -> bool:
    """Return whether an inline or custom element is boilerplate.

    A "comment" class does not count, since syntax-highlighted code uses it.
    """
    tag_markers = _STRONG_BOILERPLATE_WORDS.intersection(tag.split("-"))
    return bool(tag_markers or _ADVERT_WORDS & _tokenize_names(names))


def _find_heading_anchors(blocks: list[Block]) -> set[Element]:
    """Find headings and their sections whose names are just a title slug, like "side-effects"."""
    anchors = set()
    for heading, text, _ in blocks:
        title = _tokenize_names(text) if heading.tag in HEADINGS else set()
        if len(title) > 1 and not (
            title & _STRONG_BOILERPLATE_WORDS or title & _TEASER_WORDS
        ):
            candidates = (
                [heading, heading.parent]
                if heading.parent.tag == "section"
                else [heading]
            )
            eligible = (
                element for element in candidates if len(element.names) <= 2 * len(text)
            )
            anchors.update(
                element
                for element in eligible
                if _tokenize_names(element.names) == title
            )
    return anchors


def _find_article_element(
    elements: list[Element], blocks: list[Block]
) -> Element | None:
    """Find the likely article container: one with a headline and prose, else a semantic tag."""
    prose_chars = _count_prose_chars(elements, blocks)
    root = elements[0]
    containers = {root: root}
    for element in elements[1:]:
        is_candidate = (
            element.tag in _ARTICLE_TAGS
            or prose_chars[element] > _MIN_ARTICLE_SHARE * prose_chars[root]
        )
        containers[element] = element if is_candidate else containers[element.parent]
    h1_containers = [
        containers[block.element] for block in blocks if block.element.tag == "h1"
    ]
    tag_matches = (
        [
            e
            for e in elements
            if e.tag == tag and prose_chars[e] > _MIN_ARTICLE_SHARE * prose_chars[root]
        ]
        for tag in _ARTICLE_TAGS
    )
    for candidates in (
        [element for element in h1_containers if element is not root],
        *tag_matches,
    ):
        if candidates:
            return max(candidates, key=prose_chars.__getitem__)
    return None


def _count_prose_chars(
    elements: list[Element], blocks: list[Block]
) -> Counter[Element]:
    """Count the characters in each element's subtree, excluding links and headings."""
    prose_chars = Counter()
    for element, text, link_chars in blocks:
        if element.tag not in HEADINGS:
            prose_chars[element] += len(text) - link_chars
    for element in reversed(elements[1:]):
        prose_chars[element.parent] += prose_chars[element]
    return prose_chars


def _tokenize_names(names: str) -> set[str]:
    informative = (
        name for name in names.split() if not _UNINFORMATIVE_NAME.search(name[-80:])
    )
    return {word.lower() for name in informative for word in _NAME_WORD.findall(name)}
