"""Align the DOM trees of two pages using simple tree matching.

The algorithm is from Yang, "Identifying Syntactic Differences Between Two Programs" (1991).
Subtrees that are equivalent for matching share an interned ID, and weights are memoized per ID
pair. The common prefix and suffix of two sibling lists belong to a maximum-weight matching, so
only the range between them needs dynamic programming.
"""

from collections import Counter
from collections.abc import Iterator, Sequence

from emberline.llm.dom import Tree

# If two differing ranges both have more siblings than this, they are aligned in chunks to keep
# the cost linear in their length. No siblings are skipped.
MAX_SIBLINGS_PER_CHUNK = 100

# Indices into two sibling lists.
Pair = tuple[int, int]


def align(page: Tree, template: Tree) -> dict[int, int]:
    """Map each matched page node to its template node.

    This is the maximum-weight matching that preserves labels, parents and sibling order. Equal
    texts have double weight. When ranges are chunked, it is optimal only within each chunk.
    """
    interner = _SubtreeInterner(set(page.digests).intersection(template.digests))
    page_children = page.children()
    template_children = template.children()
    page_subtree_ids = interner.of(page, page_children)
    template_subtree_ids = interner.of(template, template_children)
    matches = [(0, 0)]
    for page_node, template_node in matches:
        if (left := page_children[page_node]) and (
            right := template_children[template_node]
        ):
            pairs = interner.pairs(
                page_subtree_ids[page_node], template_subtree_ids[template_node]
            )
            matches += [(left[i], right[j]) for i, j in pairs]
    return dict(matches)


class _SubtreeInterner:
    """Assigns subtree IDs by label, text and children. Texts unique to one page compare equal."""

    def __init__(self, common_digests: set[int]) -> None:
        self._common = common_digests
        self._forms: list[tuple[str, int, tuple[int, ...]]] = []
        self._numbers: dict[tuple, int] = {}
        self._weights: dict[Pair, int] = {}
        self._pairs: dict[Pair, list[Pair]] = {}

    def of(self, tree: Tree, children: list[list[int]]) -> list[int]:
        """Return the interned subtree ID of each node."""
        subtree_ids = [0] * len(children)
        for node in reversed(range(len(children))):
            digest = tree.digests[node]
            child_ids = tuple([subtree_ids[child] for child in children[node]])
            signature = (
                tree.labels[node],
                digest if digest in self._common else 0,
                child_ids,
            )
            subtree_ids[node] = self._numbers.setdefault(signature, len(self._forms))
            if subtree_ids[node] == len(self._forms):
                self._forms.append(signature)
        return subtree_ids

    def pairs(self, left_id: int, right_id: int) -> list[Pair]:
        """Return the index pairs of the matched children of two subtrees."""
        if (left_id, right_id) not in self._pairs:
            left = self._forms[left_id][2]
            right = self._forms[right_id][2]
            self._pairs[left_id, right_id] = list(self._pair_siblings(left, right))
        return self._pairs[left_id, right_id]

    def _weight(self, left_id: int, right_id: int) -> int:
        left_label, left_digest, left = self._forms[left_id]
        right_label, right_digest, right = self._forms[right_id]
        if left_label != right_label:
            return 0
        if not left or not right:
            return 1 + (left_digest == right_digest != 0)
        if (left_id, right_id) not in self._weights:
            child_weights = [
                self._weight(left[i], right[j])
                for i, j in self._pair_siblings(left, right)
            ]
            self._weights[left_id, right_id] = 1 + sum(child_weights)
        return self._weights[left_id, right_id]

    def _pair_siblings(
        self, left: Sequence[int], right: Sequence[int]
    ) -> Iterator[Pair]:
        pending_ranges = [(0, len(left), 0, len(right))]
        while pending_ranges:
            left_start, left_end, right_start, right_end = pending_ranges.pop()
            while (
                left_start < left_end
                and right_start < right_end
                and left[left_start] == right[right_start]
            ):
                yield left_start, right_start
                left_start = left_start + 1
                right_start = right_start + 1
            while (
                left_start < left_end
                and right_start < right_end
                and left[left_end - 1] == right[right_end - 1]
            ):
                left_end, right_end = left_end - 1, right_end - 1
                yield left_end, right_end
            left_range = range(left_start, left_end)
            right_range = range(right_start, right_end)
            if min(len(left_range), len(right_range)) > MAX_SIBLINGS_PER_CHUNK:
                left_split, right_split = _find_split_points(
                    left[left_start:left_end], right[right_start:right_end]
                )
                pending_ranges.append(
                    (
                        left_start,
                        left_range[left_split],
                        right_start,
                        right_range[right_split],
                    )
                )
                pending_ranges.append(
                    (
                        left_range[left_split],
                        left_end,
                        right_range[right_split],
                        right_end,
                    )
                )
            elif left_range and right_range:
                yield from self._heaviest(left, right, left_range, right_range)

    def _heaviest(
        self,
        left: Sequence[int],
        right: Sequence[int],
        left_range: range,
        right_range: range,
    ) -> Iterator[Pair]:
        """Yield a maximum-weight matching. DP cells hold a weight and a linked list of pairs."""
        row = [(0, ())] * (len(right_range) + 1)
        for left_index in left_range:
            prev_row, row = row, [(0, ())]
            for column, right_index in enumerate(right_range):
                best = (
                    prev_row[column + 1]
                    if prev_row[column + 1][0] >= row[-1][0]
                    else row[-1]
                )
                weight = prev_row[column][0] + self._weight(
                    left[left_index], right[right_index]
                )
                if weight > best[0]:
                    best = (weight, (left_index, right_index, prev_row[column][1]))
                row.append(best)
        backpointer = row[-1][1]
        while backpointer:
            left_index, right_index, backpointer = backpointer
            yield left_index, right_index


def _find_split_points(left: Sequence[int], right: Sequence[int]) -> Pair:
    """Return the indices of the middle ID occurring exactly once in each list, or the midpoints."""
    left_counts = Counter(left)
    right_counts = Counter(right)
    anchors = [
        subtree_id
        for subtree_id in left
        if left_counts[subtree_id] == right_counts[subtree_id] == 1
    ]
    if not anchors:
        return len(left) // 2, len(right) // 2
    pivot = anchors[len(anchors) // 2]
    return left.index(pivot), right.index(pivot)
