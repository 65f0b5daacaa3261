"""K-d trees over the letter counts of words, searched for words one edit away.

A word is a point that says how often it has each letter.  One replaced letter
moves a point by two in the sum of absolute differences, one inserted or
deleted letter by one.  So all near words lie in a small ball, and boxes of the
tree further away are left out.  What remains is compared letter by letter.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

FAR = 1 << 14  # beyond any count of letters that matters
LEAF_WORDS = 128


def codes(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row per word."""
    return np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4").reshape(len(words), -1)


def letter_counts(letters: np.ndarray, alphabet: np.ndarray) -> np.ndarray:
    """How often each row has each letter of the sorted ``alphabet``; others aren't counted."""
    columns = np.minimum(np.searchsorted(alphabet, letters), len(alphabet) - 1)
    places = (columns + np.arange(len(letters))[:, None] * len(alphabet))[alphabet[columns] == letters]
    return np.bincount(places, minlength=len(letters) * len(alphabet)).reshape(-1, len(alphabet))


@dataclass(frozen=True)
class Tree:
    """Boxes that halve space: all points have a leaf, whether they were there at first or not.

    A node's box is that of its parent with a new ``bound`` for one ``letter``
    in place of the ``old`` one, an upper bound if ``side`` is 1, a lower one if -1.
    """

    letter: np.ndarray
    side: np.ndarray
    bound: np.ndarray
    old: np.ndarray
    child: np.ndarray         # the first of two children, 0 for a leaf
    leaves: dict[int, np.ndarray]  # rows of the first points

    def within(self, points: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of a point and a leaf whose box is at most ``reach`` away."""
        flat, width = points.astype(np.int32).ravel(), points.shape[1]
        who = np.arange(len(points))
        node, far = np.zeros_like(who), np.zeros_like(who)
        found = []
        while len(who):
            is_leaf = self.child[node] == 0
            found.append((who[is_leaf], node[is_leaf]))
            who, node, far = (np.repeat(part[~is_leaf], 2) for part in (who, self.child[node], far))
            node[1::2] += 1
            value, side = flat[who * width + self.letter[node]], self.side[node]
            far += np.maximum(side * (value - self.bound[node]), 0) - np.maximum(side * (value - self.old[node]), 0)
            near = far <= reach
            who, node, far = who[near], node[near], far[near]
        return tuple(np.concatenate(part) for part in zip(*found)) if found else (who, node)


def build(points: np.ndarray, leaf_points: int = LEAF_WORDS) -> Tree:
    """Split at the median of the letter that varies most, until leaves are small or all alike."""
    nodes, boxes, rows, child = [(0, 1, FAR, FAR)], [{}], [np.arange(len(points))], [0]
    leaves = {}
    for node, own in enumerate(rows):  # grows while it runs
        values = points[own]
        letter = int(values.var(axis=0).argmax()) if len(own) > leaf_points else 0
        values = values[:, letter]
        if len(own) <= leaf_points or values.min() == values.max():
            leaves[node] = own
            continue
        cut = max(int(np.median(values)), int(values.min()) + 1)  # from here on, points go to the second child
        child[node] = len(rows)
        for side, bound in ((1, cut - 1), (-1, cut)):
            nodes.append((letter, side, bound, boxes[node].get((letter, side), side * FAR)))
            boxes.append(boxes[node] | {(letter, side): bound})
            rows.append(own[side * (values - bound) <= 0])
            child.append(0)
    return Tree(*np.array(nodes).T, np.array(child), leaves)


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether rows of ``a`` and ``b``, words of equal or neighbouring lengths, differ by exactly one edit."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    short, long = (a, b) if a.shape[1] < b.shape[1] else (b, a)
    before = np.logical_and.accumulate(short == long[:, :-1], axis=1).sum(axis=1)
    after = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return before + after >= short.shape[1]


def near_pairs(words: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``others`` and of ``words`` (code points) that are one edit apart."""
    alphabet = np.unique(np.concatenate([np.unique(words), np.unique(others)]))
    points, asked = letter_counts(words, alphabet), letter_counts(others, alphabet)
    reach = 2 if words.shape[1] == others.shape[1] else 1
    tree = build(points)
    who, leaf = tree.within(asked, reach)
    order = np.argsort(leaf, kind="stable")
    who, leaf = who[order], leaf[order]
    # one edit changes counts by one each, so squares add up to as much as absolute values
    points, asked = points.astype(np.float32), asked.astype(np.float32)
    own, of_asked = (points ** 2).sum(axis=1), (asked ** 2).sum(axis=1)
    found = [(who[:0], who[:0])]
    starts = np.flatnonzero(np.diff(leaf, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(leaf)]):
        rows = tree.leaves[int(leaf[start])]
        for at in range(start, end, 1 << 13):
            group = who[at:min(at + (1 << 13), end)]
            apart = of_asked[group, None] + own[rows] - 2 * asked[group] @ points[rows].T
            i, j = np.divmod(np.flatnonzero(apart == reach), len(rows))
            i, j = group[i], rows[j]
            right = one_edit_apart(others[i], words[j])
            found.append((i[right], j[right]))
    return tuple(np.concatenate(part) for part in zip(*found))
