"""Score an HTML page's containers as main content candidates and extract their text."""

from collections import defaultdict
from collections.abc import Collection
from itertools import takewhile

import xxhash

from kinemill.llm.html_marks import BoilerplateLevel, is_article
from kinemill.llm.html_outline import CONTAINER_TAGS, TextBlock, parse_outline

# Fraction of a container's weight passed to its parent, so plain wrappers don't score highest.
_NESTED_SCORE_RATIO = 0.7
_TAG_BONUS = {"article": 2.0, "main": 1.2}
_HEADLINE_BONUS = 1.5
# Score multiplier for the highest boilerplate level of a container or its ancestors.
_BOILERPLATE_PENALTY = {
    BoilerplateLevel.NONE: 1.0,
    BoilerplateLevel.DOUBTFUL: 0.5,
    BoilerplateLevel.LIKELY: 0.1,
    BoilerplateLevel.CERTAIN: 0.0,
}
# A non-prose block above this link density may be navigation.
_MAX_LINK_DENSITY = 0.6


class ScoredPage:
    """A parsed page's elements (`parts`) and the `scores` of its main content candidates."""

    def __init__(self, html: str) -> None:
        self._outline = outline = parse_outline(html)
        self.parts = outline.parts
        self._has_prose = [False] * len(outline.parts)
        self._has_headline = [False] * len(outline.parts)
        weights = [0.0] * len(outline.parts)
        headline_parts = set()
        for block in outline.blocks:
            # Keep the weight positive so that a link-only article remains a candidate.
            weights[block.part] += max(len(block.text) - block.link_chars, 0.01)
            self._has_prose[block.part] |= block.is_prose
            self._has_headline[block.part] |= block.is_headline
            if block.is_headline:
                headline_parts.add(block.part)
        for index in range(len(outline.parts) - 1, 0, -1):
            part = outline.parts[index]
            # A div with a boilerplate-like name and no prose is likely to be boilerplate.
            if (
                part.mark == BoilerplateLevel.DOUBTFUL
                and part.tag == "div"
                and not self._has_prose[index]
            ):
                part.mark = BoilerplateLevel.LIKELY
            if part.mark < BoilerplateLevel.LIKELY:
                decay = _NESTED_SCORE_RATIO if part.tag in CONTAINER_TAGS else 1
                weights[part.parent] += (
                    decay * _BOILERPLATE_PENALTY[part.mark] * weights[index]
                )
                self._has_prose[part.parent] |= self._has_prose[index]
                self._has_headline[part.parent] |= self._has_headline[index]
            if index in headline_parts:
                weights[index] *= _HEADLINE_BONUS
        self.scores = self._scored(weights)

    def best(self) -> int | None:
        """Return the index of the main content container, or None if there are no candidates.

        Start at the highest-scoring container (the first if tied) and expand to its enclosing
        article or, failing that, through consecutive ancestors that directly contain prose.
        """
        if not self.scores:
            return None
        lineage = self._outline.outward(max(self.scores, key=self.scores.__getitem__))
        top_candidate, *ancestors = lineage = [i for i in lineage if i in self.scores]
        articles = [
            i for i in lineage if is_article(self.parts[i].tag, self.parts[i].classes)
        ]
        if articles:
            return min(articles, key=lambda i: self.parts[i].tag != "article")
        prose_parts = {
            block.part for block in self._outline.blocks if block.is_prose
        } - {0}
        return [top_candidate, *takewhile(prose_parts.__contains__, ancestors)][-1]

    def candidates(self) -> dict[int, int]:
        """Map each candidate path's key to the index of its highest-scoring container."""
        by_score = sorted(self.scores, key=lambda index: (self.scores[index], -index))
        return {self.parts[index].key: index for index in by_score}

    def path(self, index: int) -> str:
        """Return the generalised DOM path of an element."""
        return " ".join(
            self.parts[i].step for i in reversed(self._outline.outward(index))
        )

    def outranks(self, index: int, other: int) -> bool:
        """Return whether `index` is an `<article>` with a headline and `other` has no headline."""
        is_article = self.parts[index].tag == "article" and self._has_headline[index]
        return is_article and not self._has_headline[other]

    def blocks_at(self, index: int) -> list[TextBlock]:
        """Return the blocks in a container and its matching siblings, excluding boilerplate."""
        selected = self._with_siblings(index)
        for i in range(min(selected) + 1, len(self.parts)):
            if (
                self.parts[i].parent in selected
                and self.parts[i].mark < BoilerplateLevel.LIKELY
            ):
                selected.add(i)
        blocks = [block for block in self._outline.blocks if block.part in selected]
        if self.parts[index].in_article:
            return blocks
        # Without article markup, treat leading link-heavy blocks as navigation. Also trim
        # trailing ones if the container is the page root.
        content_indices = [
            i for i, block in enumerate(blocks) if not _is_link_heavy(block)
        ]
        return (
            blocks[content_indices[0] : None if index else content_indices[-1] + 1]
            if content_indices
            else []
        )

    def inserts(self, index: int, blocks: list[TextBlock]) -> dict[int, int]:
        """Map each nested boilerplate candidate to a hash of its path and direct text.

        Candidates are named containers and link lists with less than half of the text in `blocks`.
        """
        blocks_by_part = defaultdict(list)
        total_chars = sum(len(block.text) for block in blocks)
        for block in blocks:
            blocks_by_part[block.part].append(block)
        hashes = {}
        for i, part_blocks in blocks_by_part.items():
            part = self.parts[i]
            text = "\n".join(block.text for block in part_blocks)
            is_named_container = part.step != part.tag and part.tag in (
                "div",
                "ul",
                "ol",
                "dl",
            )
            is_minor = part.key != self.parts[index].key and 2 * len(text) < total_chars
            if (
                is_minor
                and not self._has_headline[i]
                and (is_named_container or all(map(_is_link_heavy, part_blocks)))
            ):
                hashes[i] = digest(text, part.key)
        return hashes

    def text_at(self, index: int, boilerplate_hashes: Collection[int] = ()) -> str:
        """Join the text of `blocks_at`, dropping `inserts` that match `boilerplate_hashes`."""
        blocks = self.blocks_at(index)
        hashes = self.inserts(index, blocks) if boilerplate_hashes else {}
        return "\n".join(
            b.text for b in blocks if hashes.get(b.part) not in boilerplate_hashes
        )

    def _scored(self, weights: list[float]) -> dict[int, float]:
        effective_levels = [BoilerplateLevel.NONE]
        for part in self.parts[1:]:
            effective_levels.append(max(part.mark, effective_levels[part.parent]))
        part_levels = list(zip(self.parts, effective_levels, strict=True))
        has_article = any(
            part.tag in _TAG_BONUS and level < BoilerplateLevel.LIKELY
            for part, level in part_levels
        )
        scores = {}
        for index, (part, level) in enumerate(part_levels):
            score = (
                weights[index]
                * _TAG_BONUS.get(part.tag, 1)
                * _BOILERPLATE_PENALTY[level]
            )
            is_excluded = level == BoilerplateLevel.LIKELY and (
                has_article or not self._has_prose[index]
            )
            if score and part.tag in CONTAINER_TAGS and not is_excluded:
                scores[index] = score
        return scores

    def _with_siblings(self, index: int) -> set[int]:
        target = self.parts[index]
        # Siblings without classes share only a tag, so their content must be similar too.
        skip_prose_check = (
            target.classes or target.tag == "section" or not self._has_prose[index]
        )
        return {index} | {
            i
            for i in self.scores
            if (part := self.parts[i]).parent == target.parent
            and (part.step, part.classes, part.mark)
            == (target.step, target.classes, target.mark)
            and (skip_prose_check or self._has_prose[i] and target.tag != "article")
        }


def digest(text: str, seed: int = 0) -> int:
    """Return a hash of `text` that fits in a signed 64-bit column."""
    return xxhash.xxh64_intdigest(text.encode(errors="replace"), seed) >> 1


def _is_link_heavy(block: TextBlock) -> bool:
    return not block.is_prose and block.link_chars > _MAX_LINK_DENSITY * len(block.text)
