"""Feature extraction for leaf blocks, based on their ancestors, position and text."""

import re
from collections import Counter
from typing import NamedTuple

from slotcast.llm.html_blocks import BLOCK_TAGS, HEADING_TAGS, Block, Element

# Tags and class, id and role tokens that mark the boilerplate around an article.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb
    breadcrumbs byline comment commentlist comments complementary consent contentinfo cookie cookies
    copyright discussion disqus foot footer gdpr login masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo recommended related replies reply responses
    search share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar
    widget""".split()
)
# These mark the site header when outside an article, and the headline when inside one.
HEADER_WORDS = frozenset("head header".split())
# Class and id tokens that mark the article container and its enclosing region, respectively.
ARTICLE_WORDS = frozenset("article entry post story".split())
REGION_WORDS = frozenset("content main".split())

# Phrases that are typical of notices.
_NOTICE = re.compile(
    r"©|all rights reserved|advertisement|cookies|copyright|log in|newsletter|privacy policy"
    r"|sign in|sign up|sponsored|subscribe|terms of (?:use|service)"
)
_NOTICE_CHARS = 300
# Headings that introduce reader comments and teasers after an article.
_APPENDIX_HEADING = re.compile(
    r"(?:\d+ |readers?'? |user )?(?:comments?|replies|responses?)(?: \(\d+\)| to [\"“].*)?:?"
    r"|leave a (?:comment|reply)|(?:more|related) (?:articles|posts|stories)|you may also like"
)
_LANDMARK_TAGS = BOILERPLATE_TAGS | {"article", "header", "main"}
_GROUPING_TAGS = _LANDMARK_TAGS | {"body", "center", "div", "section", "td"}
# Article marker levels, most specific first, and the fraction of non-link text each must cover.
_ARTICLE_TAG = 4
_ARTICLE_NAME = 3
_MAIN_TAG = 2
_REGION_NAME = 1
_MIN_PROSE_COVERAGE = {
    _ARTICLE_TAG: 0.25,
    _ARTICLE_NAME: 0.6,
    _MAIN_TAG: 0.25,
    _REGION_NAME: 0.4,
}


class _AncestorContext(NamedTuple):
    """Markup signals accumulated from an element and its ancestors."""

    tags: frozenset[str]
    names: frozenset[str]
    cues: frozenset[str]
    articles: int
    claim: int
    group: Element

    @property
    def chrome(self) -> bool:
        """Whether the text is excluded as boilerplate when locating the article container."""
        return "tag" in self.cues or "name" in self.cues or "id" in self.cues


def extract_block_features(
    blocks: list[Block], elements: list[Element], use_landmarks: bool = True
) -> list[list[str]]:
    """Return the names of the active features for each block.

    Pages with and without article markup have separate features, prefixed ``marked`` and ``plain``,
    because text features need more weight when the markup gives no signal. If ``use_landmarks`` is
    false, the page is treated as if built from anonymous divs. No feature acts as a hard rule.
    """
    contexts = _build_ancestor_contexts(blocks, elements, use_landmarks)
    marker_level = _select_article_marker_level(blocks, contexts)
    in_main_container = _in_main_container(blocks, elements, contexts)
    headline_idx = next((i for i, block in enumerate(blocks) if block.tag == "h1"), -1)
    prefix = "marked " if marker_level else "plain "
    in_appendix = _in_appendix(blocks, elements)
    block_features = []
    for i, (block, zone) in enumerate(
        zip(blocks, _assign_zones(blocks, contexts, marker_level))
    ):
        context, text = contexts[block.element], block.text
        heading_type = "headline" if block.tag == "h1" else block.tag in HEADING_TAGS
        feature_names = [
            f"zone={zone}",
            f"tag={_effective_tag(block.tag, use_landmarks)}",
            f"core={in_main_container[block.element]}",
            f"length={min(len(text).bit_length(), 10)}",
            f"links={round(3 * block.link_share)} heading={heading_type}",
            f"articles={min(context.articles, 2)}",
            f"appendix={in_appendix[i]}",
            f"sentence={text[-1] in '.!?…。'}",
            f"before_headline={i < headline_idx}",
            f"last={i == len(blocks) - 1}",
            f"notice={len(text) < _NOTICE_CHARS and bool(_NOTICE.search(text.lower()))}",
            *[f"within={name}" for name in context.tags],
            *[f"named={name}" for name in context.names],
        ]
        block_features.append(
            [
                *[prefix + name for name in feature_names],
                *[f"cue={cue}" for cue in context.cues],
            ]
        )
    return block_features


def _effective_tag(tag: str, use_landmarks: bool) -> str:
    return tag if use_landmarks or tag not in _LANDMARK_TAGS else "div"


def _non_link_text_length(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)


def _build_ancestor_contexts(
    blocks: list[Block], elements: list[Element], use_landmarks: bool
) -> dict[Element, _AncestorContext]:
    wrappers = _find_article_wrappers(blocks, elements)
    first_blocks = _find_first_blocks(blocks)
    empty = frozenset()
    contexts = {elements[0]: _AncestorContext(empty, empty, empty, 0, 0, elements[0])}
    for element in elements[1:]:
        inherited = contexts[element.parent]
        tag = _effective_tag(element.tag, use_landmarks)
        tokens = element.names | element.ids if use_landmarks else empty
        if not tokens and tag not in BLOCK_TAGS:
            contexts[element] = inherited
            continue
        marker_level = max(inherited.claim, _article_marker_level(tag, tokens))
        use_cues = use_landmarks and element not in wrappers
        contexts[element] = _AncestorContext(
            inherited.tags | {tag} if tag in BLOCK_TAGS else inherited.tags,
            tokens & element.names or inherited.names,
            (
                inherited.cues
                | _find_boilerplate_cues(
                    element, marker_level, first_blocks.get(element)
                )
                if use_cues
                else inherited.cues
            ),
            inherited.articles + (tag == "article"),
            marker_level,
            element if element.tag in _GROUPING_TAGS else inherited.group,
        )
    return contexts


def _find_boilerplate_cues(
    element: Element, marker_level: int, first_block: Block | None
) -> set[str]:
    """Return the tag and attribute cues suggesting that an element is boilerplate."""
    tag, cues = element.tag, set()
    if tag in BOILERPLATE_TAGS or (tag == "header" and marker_level <= _REGION_NAME):
        cues = {"tag", f"tag {tag}"}
    if not (element.names or element.ids):
        return cues
    keywords = (
        BOILERPLATE_WORDS | HEADER_WORDS
        if marker_level <= _REGION_NAME
        else BOILERPLATE_WORDS
    )
    # Heading and section ids are derived from their titles to serve as link anchors.
    has_title = first_block and first_block.tag in HEADING_TAGS and marker_level
    is_anchor = tag in HEADING_TAGS or tag == "section"
    is_anchor = is_anchor or (
        has_title and element.ids <= set(first_block.text.lower().split())
    )
    for cue_type, tokens in (
        ("name", element.names),
        ("anchor" if is_anchor else "id", element.ids),
    ):
        cues.update(
            cue
            for word in tokens & keywords
            for cue in (cue_type, f"{cue_type} {word}")
        )
    return cues


def _find_first_blocks(blocks: list[Block]) -> dict[Element, Block]:
    """Map each element to the first block it contains."""
    first_blocks = {}
    for block in blocks:
        element = block.element
        while element and element not in first_blocks:
            first_blocks[element], element = block, element.parent
    return first_blocks


def _in_appendix(blocks: list[Block], elements: list[Element]) -> list[bool]:
    """Flag each block that is a heading like "Comments" or follows one within the same parent."""
    start_indices: dict[Element | None, int] = {}
    for i, block in enumerate(blocks):
        is_subheading = block.tag in HEADING_TAGS and block.tag != "h1"
        if is_subheading and _APPENDIX_HEADING.fullmatch(block.text.lower()):
            start_indices.setdefault(block.element.block.parent, i)
    sentinel = len(blocks)
    for element in elements if start_indices else ():
        start_indices[element] = min(
            start_indices.get(element, sentinel),
            start_indices.get(element.parent, sentinel),
        )
    return [
        start_indices.get(block.element, sentinel) <= i
        for i, block in enumerate(blocks)
    ]


def _article_marker_level(tag: str, tokens: frozenset[str]) -> int:
    """Rate how specifically an element's markup identifies it as the article container."""
    if tag == "article":
        return _ARTICLE_TAG
    if tag not in _GROUPING_TAGS:
        return 0
    if tokens & ARTICLE_WORDS:
        return _ARTICLE_NAME
    return _MAIN_TAG if tag == "main" else _REGION_NAME if tokens & REGION_WORDS else 0


def _find_article_wrappers(
    blocks: list[Block], elements: list[Element]
) -> set[Element]:
    """Find the article's wrappers, which are not boilerplate even if named like ``sidebar-left``."""
    text_lengths = dict.fromkeys(elements, 0.0)
    for block in blocks:
        if block.tag not in HEADING_TAGS:
            text_lengths[block.element] += _non_link_text_length(block)
    main_containers, headline_ancestors = set(), set()
    for element in reversed(elements[1:]):
        text_lengths[element.parent] += text_lengths[element]
        if element.tag == "main" or element in main_containers:
            main_containers.update((element, element.parent))
        if element.tag == "h1" or element in headline_ancestors:
            headline_ancestors.add(element.parent)
    first_article = [element for element in elements if element.tag == "article"][:1]
    candidates = headline_ancestors.union(first_article)
    return main_containers | {
        candidate
        for candidate in candidates
        if 2 * text_lengths[candidate] > text_lengths[elements[0]]
    }


def _select_article_marker_level(
    blocks: list[Block], contexts: dict[Element, _AncestorContext]
) -> int:
    """Return the most specific marker level that covers enough non-link text, or 0 if none does.

    An ``article`` or ``main`` tag that contains the headline qualifies regardless of coverage.
    """
    text_lengths = [0.0] * (_ARTICLE_TAG + 1)
    headline_level = 0
    for block in blocks:
        if not (context := contexts[block.element]).chrome:
            text_lengths[context.claim] += _non_link_text_length(block)
            headline_level = max(headline_level, context.claim * (block.tag == "h1"))
    for marker_level, min_coverage in _MIN_PROSE_COVERAGE.items():
        tag_has_headline = headline_level == marker_level and marker_level in (
            _ARTICLE_TAG,
            _MAIN_TAG,
        )
        if tag_has_headline or sum(text_lengths[marker_level:]) > min_coverage * sum(
            text_lengths
        ):
            return marker_level
    return 0


def _assign_zones(
    blocks: list[Block], contexts: dict[Element, _AncestorContext], marker_level: int
) -> list[str]:
    """Assign each block a zone. A headline just before the article container counts as content."""
    zones = [
        (
            "chrome"
            if context.chrome
            else "content" if context.claim >= marker_level else "outside"
        )
        for context in (contexts[block.element] for block in blocks)
    ]
    content_start = zones.index("content") if "content" in zones else 0
    follows_headline = (
        content_start
        and blocks[content_start - 1].tag == "h1"
        and blocks[content_start].tag != "h1"
    )
    if follows_headline and zones[content_start - 1] == "outside":
        zones[content_start - 1] = "content"
    return zones


def _in_main_container(
    blocks: list[Block],
    elements: list[Element],
    contexts: dict[Element, _AncestorContext],
) -> dict[Element, bool]:
    """Flag elements in the container with the most non-link text, preferring one with a headline."""
    scores: Counter[Element] = Counter()
    headline_groups = set()
    for block in blocks:
        if contexts[block.element].chrome:
            continue
        block_element = block.element.block
        group = contexts[block_element.parent or block_element].group
        parent_group = contexts[group.parent or group].group
        scores[group] += _non_link_text_length(block)
        scores[parent_group] += (
            _non_link_text_length(block) / 2 * (parent_group is not group)
        )
        if block.tag == "h1":
            headline_groups.add(group)
    main_container = max(
        scores,
        key=lambda group: scores[group] * (1 + 3 * (group in headline_groups)),
        default=None,
    )
    is_inside = {None: False}
    for element in elements:
        is_inside[element] = element is main_container or is_inside[element.parent]
    return is_inside
