"""Wrapper induction from a sample of a site's pages, using simple tree matching (Yang, 1991).

The wrapper is a tree of slots. Each page is aligned with it, and unmatched nodes are inserted as new
slots, as in Zhai and Liu's partial tree alignment (2005). Siblings with the same shape, such as the
paragraphs of an article, share a slot, so the alignment cost does not grow with their number.
"""

from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple, Self

from tablewash.llm.dom import Node


class Shape(NamedTuple):
    """The structure of a DOM subtree, with text omitted and child shapes deduplicated."""

    tag: str
    name: str
    children: tuple[Self, ...]


@dataclass(eq=False)
class Slot:
    """A position in the site template, with the number of pages that fill it, in total and per text."""

    tag: str
    name: str
    children: list[Self] = field(default_factory=list)
    n_pages: int = 0
    texts: Counter = field(default_factory=Counter)
    alignments: dict[Shape, dict[Shape, Self]] = field(default_factory=dict)

    def align(self, shape: Shape) -> dict[Shape, Self]:
        """Map each child of `shape` to a child slot, inserting new slots for unmatched children."""
        if shape not in self.alignments:
            _, matched = match_trees(shape, self)
            position = 0
            for child in shape.children:
                if child not in matched:
                    matched[child] = Slot(child.tag, child.name)
                    self.children.insert(position, matched[child])
                position = self.children.index(matched[child], position) + 1
            self.alignments[shape] = matched
        return self.alignments[shape]


def match_trees(shape: Shape, slot: Slot) -> tuple[int, dict[Shape, Slot]]:
    """Return the weight and child pairs of the maximum-weight matching that preserves order and ancestry.

    Nodes match if their tags are equal. A pair has weight 1, or 2 if their names are also equal.
    """
    if shape.tag != slot.tag:
        return 0, {}
    weights = [[0] * (len(slot.children) + 1)]
    for child in shape.children:
        prev_row, row = weights[-1], [0]
        for column, child_slot in enumerate(slot.children):
            row.append(
                max(
                    row[-1],
                    prev_row[column + 1],
                    prev_row[column] + match_trees(child, child_slot)[0],
                )
            )
        weights.append(row)

    matched = {}
    i = len(shape.children)
    j = len(slot.children)
    while i and j:
        if weights[i][j] == weights[i][j - 1]:
            j -= 1
        elif weights[i][j] == weights[i - 1][j]:
            i -= 1
        else:
            i, j = i - 1, j - 1
            matched[shape.children[i]] = slot.children[j]
    return 1 + (shape.name == slot.name) + weights[-1][-1], matched


def find_constant_blocks(pages: list[Node], min_share: float) -> dict[Node, int]:
    """Return the text blocks that are identical on two or more `pages`, mapped to their page counts.

    The text must occur on at least `min_share` of the pages that fill the block's slot. Pages with
    identical text are counted once, so that copies of an article are not mistaken for a template.
    """
    wrapper, block_slots, seen_texts = Slot("body", ""), {}, set()
    for page in pages:
        page_slots = _fill(wrapper, page)
        block_slots |= page_slots
        if (page_text := tuple(block.text for block in page_slots)) not in seen_texts:
            seen_texts.add(page_text)
            for slot in set(page_slots.values()):
                slot.n_pages += 1
            for slot, text in {
                (slot, block.text) for block, slot in page_slots.items()
            }:
                slot.texts[text] += 1
    return {
        block: n_pages
        for block, slot in block_slots.items()
        if (n_pages := slot.texts[block.text]) >= max(2, min_share * slot.n_pages)
    }


def _fill(wrapper: Slot, page: Node) -> dict[Node, Slot]:
    """Align `page` with `wrapper` and return the slot of each text block, in document order."""
    nodes = list(page.walk())
    shapes = {}
    slots = {page: wrapper}
    for node in reversed(nodes):
        shapes[node] = Shape(
            node.tag, node.name, tuple(dict.fromkeys(map(shapes.get, node.children)))
        )
    for node in nodes:
        if node.children:
            child_slots = slots[node].align(shapes[node])
            slots.update((child, child_slots[shapes[child]]) for child in node.children)
    return {node: slots[node] for node in nodes if node.text}
