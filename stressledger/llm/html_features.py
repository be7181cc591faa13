"""Per-block features for the extractor, based on DOM ancestors, text and position on the page."""

import re
from collections import Counter
from typing import NamedTuple

from stressledger.llm.crf import Step
from stressledger.llm.html_blocks import BLOCK_TAGS, HEADING_TAGS, Block, Element

# Tag names and class, id or role keywords that identify each page region.
REGION_KEYWORDS = {
    "content": "article main content post entry story text body prose",
    "menu": "nav menu navbar navigation breadcrumb breadcrumbs pagination pager toolbar skip toc",
    "header": "header masthead topbar logo branding",
    "footer": "footer contentinfo copyright legal colophon foot",
    "sidebar": "aside sidebar side widget widgets complementary rail",
    "notice": "dialog cookie cookies consent gdpr notice alert banner modal popup paywall",
    "advert": "ad ads advert adverts advertisement advertising adsense sponsor sponsored promo",
    "comment": "comment comments commentlist reply replies respond responses discussion",
    "related": "related recommended popular trending teaser share sharing social tags",
    "byline": "byline meta author dateline",
    "form": "form newsletter subscribe signup login search",
}

# Less common keywords, third-party widget names, and German, French and Spanish equivalents.
_REGION_SYNONYMS = {
    "content": "inhalt beitrag contenu contenido",
    "sidebar": "seitenleiste",
    "notice": "alertdialog decoration overlay toast",
    "advert": "adsbygoogle adslot adunit werbung anzeige publicite publicidad anuncio",
    "comment": "disqus kommentar kommentare commentaire commentaires comentario comentarios",
    "related": "outbrain taboola sharedaddy",
    "form": "button",
}
_REGION_BY_KEYWORD = {
    keyword: region
    for region, keywords in (*REGION_KEYWORDS.items(), *_REGION_SYNONYMS.items())
    for keyword in keywords.split()
}
_NAME_TOKEN_PATTERN = re.compile("[A-Z]+(?![a-z])|[A-Z]?[a-z]+")

# Keywords distinctive enough to match as substrings, as in "sitefooter".
_EMBEDDED_KEYWORD_PATTERN = re.compile(
    "advert|breadcrumb|comments|cookie|footer|navbar|newsletter|sidebar"
)

# Classes such as "has-sidebar" that describe a state or topic rather than the element's role.
_STATE_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|no|with|is|tag|category)[-_]\S*+")

# Phrases commonly found in short boilerplate blocks.
BOILERPLATE_PHRASES = (
    "©",
    "all rights reserved",
    "cookies",
    "advertisement",
    "sponsored",
    "subscribe",
    "sign in",
    "privacy policy",
    "share this",
    "read more",
    "comments",
    "reply",
    "posted by",
    " | ",
)
_BOILERPLATE_PATTERN = re.compile("|".join(map(re.escape, BOILERPLATE_PHRASES)))

# Headings that start a comment section, which runs until the next heading of the same level.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"[\W\d]*+(?:reader |user )?"
    r"(?:comments?|responses|replies|leave a reply|kommentare|commentaires|comentarios)[\W\d]*+",
    re.I,
)

# The previous block is a sibling in the same regions, a non-sibling in them, or anything else.
N_TRANSITION_TYPES = 3

# When scoring text density, boost headlines and heavily down-weight boilerplate regions.
_HEADLINE_WEIGHT = 200
_BOILERPLATE_WEIGHT = 0.02


class _AncestorContext(NamedTuple):
    tags: frozenset[str] = frozenset()
    regions: frozenset[str] = frozenset()
    nearest: str = "none"

    @property
    def is_furniture(self) -> bool:
        return bool(self.regions - {"content"})


def _non_link_text_length(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)


def _find_comment_sections(
    blocks: list[Block], elements: list[Element]
) -> set[Element]:
    """Return each comment-section heading and the sibling elements in its section."""
    subheading_tags = HEADING_TAGS - {"h1"}
    subheadings = (
        block for block in blocks if block.element.block.tag in subheading_tags
    )
    comment_headings = {
        heading.element.block
        for heading in subheadings
        if _COMMENTS_HEADING_PATTERN.fullmatch(heading.text)
    }
    comment_elements, open_headings = set(), {}
    for element in elements if comment_headings else ():
        if element in comment_headings:
            open_headings[element.parent] = element.tag
        elif open_headings.get(element.parent) == element.tag:
            del open_headings[element.parent]
        if element.parent in open_headings:
            comment_elements.add(element)
    return comment_elements


def _build_ancestor_contexts(
    blocks: list[Block], elements: list[Element]
) -> dict[Element, _AncestorContext]:
    """Propagate tags and regions from each element to its descendants.

    An element containing the headline, other blocks and most of the non-link text is treated as a
    page wrapper. Its name, such as "content-sidebar-wrap", does not mark its contents as
    boilerplate.
    """
    text_lengths = Counter()
    n_blocks = Counter()
    n_headlines = Counter()
    for block in blocks:
        text_lengths[block.element] += _non_link_text_length(block)
        n_blocks[block.element] += 1
        n_headlines[block.element] += block.element.block.tag == "h1"
    for element in reversed(elements[1:]):
        n_headlines[element.parent] += n_headlines[element] + (element.tag == "main")
        text_lengths[element.parent] += text_lengths[element]
        n_blocks[element.parent] += n_blocks[element]

    contexts = {elements[0]: _AncestorContext()}
    comment_elements = _find_comment_sections(blocks, elements)
    for element in elements[1:]:
        parent_context = contexts[element.parent]
        names = _STATE_CLASS_PATTERN.sub("", element.names)
        tokens = [
            *element.tag.split("-"),
            *_NAME_TOKEN_PATTERN.findall(names),
            *_EMBEDDED_KEYWORD_PATTERN.findall(names),
        ]
        regions = {
            _REGION_BY_KEYWORD[token]
            for token in map(str.lower, tokens)
            if token in _REGION_BY_KEYWORD
        }
        if element in comment_elements:
            regions.add("comment")
        is_wrapper = (
            n_headlines[element] and n_blocks[element] > 1 and element.tag != "header"
        )
        if is_wrapper and text_lengths[element] > text_lengths[elements[0]] / 2:
            regions &= {"content"}
        tags = parent_context.tags | ({element.tag} & BLOCK_TAGS)
        nearest_region = min(
            regions - {"content"} or regions, default=parent_context.nearest
        )
        context = _AncestorContext(
            tags, parent_context.regions | regions, nearest_region
        )
        contexts[element] = parent_context if context == parent_context else context
    return contexts


def _find_densest_subtree(
    blocks: list[Block],
    elements: list[Element],
    contexts: dict[Element, _AncestorContext],
) -> set[Element]:
    """Return the subtree whose root has the most non-link text in its children and grandchildren."""
    scores: Counter[Element] = Counter()
    for block in blocks:
        container = block.element.block
        context = contexts[block.element]
        weight = _non_link_text_length(block) + _HEADLINE_WEIGHT * (
            container.tag == "h1"
        )
        weight *= _BOILERPLATE_WEIGHT if context.is_furniture else 1
        for decay in (1, 0.6):
            container = container.parent or container
            scores[container] += (
                weight * decay * (0.5 if container is elements[0] else 1)
            )
    subtree = {max(scores, key=scores.get)}
    for element in elements:
        if element.parent in subtree:
            subtree.add(element)
    return subtree


def _extract_text_features(block: Block) -> list[str]:
    length_bin = min(len(block.text) // 8, 64).bit_length()
    link_density_bin = -(-block.link_share * 3 // 1)
    has_boilerplate_phrase = (
        length_bin < 6 and _BOILERPLATE_PATTERN.search(block.text.lower()) is not None
    )
    return [
        f"length={length_bin}",
        f"links={link_density_bin:.0f}",
        f"sentence={block.text[-1] in '.!?。'}",
        f"stock={has_boilerplate_phrase}",
    ]


def extract_page_features(blocks: list[Block], elements: list[Element]) -> list[Step]:
    """Return each block's features and its transition type from the previous block."""
    if not blocks:
        return []
    contexts = _build_ancestor_contexts(blocks, elements)
    densest_subtree = _find_densest_subtree(blocks, elements, contexts)
    block_contexts = [contexts[block.element] for block in blocks]
    non_boilerplate_tags = {
        tag for ctx in set(block_contexts) if not ctx.is_furniture for tag in ctx.tags
    }
    landmark = next(
        (tag for tag in ("article", "main") if tag in non_boilerplate_tags), None
    )

    steps, previous, position, headline_state = [], None, "before", "none"
    for block, context in zip(blocks, block_contexts):
        container = block.element.block
        position = (
            "inside"
            if block.element in densest_subtree
            else "before" if position == "before" else "after"
        )
        in_landmark = "unmarked" if landmark is None else landmark in context.tags
        boilerplate_feature = f"furniture={context.is_furniture}"
        in_content = "content" in context.regions
        local_features = [f"tag={container.tag}", *_extract_text_features(block)]
        features = [
            *local_features,
            *(f"under={tag}" for tag in sorted(context.tags)),
            *(f"region={region}" for region in sorted(context.regions)),
            f"nearest={context.nearest}",
            f"parent={(container.parent or container).block.tag}",
            f"headline={headline_state}",
            boilerplate_feature,
            f"{boilerplate_feature} densest={position}",
            f"{boilerplate_feature} landmark={in_landmark}",
            f"{boilerplate_feature} landmark={in_landmark} densest={position} content={in_content}",
        ]
        if not context.is_furniture:
            features += [
                f"{feature} body={in_landmark is True or position == 'inside'}"
                for feature in local_features
            ]
        if container.tag == "h1":
            features.append(f"h1 nearest={context.nearest} content={in_content}")
            headline_state = "passed"
        transition_type = 0 if previous and previous[0] is container.parent else 1
        steps.append(
            (
                features,
                transition_type if previous and previous[1] == context.regions else 2,
            )
        )
        previous = (container.parent, context.regions)
    return steps
