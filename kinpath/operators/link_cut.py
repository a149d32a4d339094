"""A dynamic forest that answers ancestor queries in amortized logarithmic time, at any depth.

This is a link-cut tree (Sleator and Tarjan, 1983): paths of the forest are stored as splay trees.
"""

from __future__ import annotations

_ABOVE, _BELOW = 0, 1


class ForestNode:
    """A link-cut tree node, initially the root of a single-node tree."""

    def __init__(self) -> None:
        # The parent in the splay tree or, for a splay root, the path-parent pointer.
        self._up: ForestNode | None = None
        self._sides: list[ForestNode | None] = [None, None]

    def is_below(self, other: ForestNode) -> bool:
        self._expose()
        other._splay()
        return self._up is not None

    def move_under(self, parent: ForestNode | None) -> None:
        """Move this subtree under ``parent``, which must be outside it, or detach it if None."""
        self._expose()
        if ancestor_subtree := self._sides[_ABOVE]:
            ancestor_subtree._up = self._sides[_ABOVE] = None
        self._up = parent

    def _expose(self) -> None:
        """Make the path from the tree root to this node a single splay tree rooted at this node."""
        previous, node = None, self
        while node:
            node._splay()
            node._sides[_BELOW] = previous
            previous, node = node, node._up
        self._splay()

    def _side(self) -> int | None:
        parent_children = self._up._sides if self._up else ()
        return parent_children.index(self) if self in parent_children else None

    def _splay(self) -> None:
        while (side := self._side()) is not None:
            parent_side = self._up._side()
            if parent_side is not None:
                (self._up if side == parent_side else self)._rotate()
            self._rotate()

    def _rotate(self) -> None:
        parent, side = self._up, self._side()
        if (parent_side := parent._side()) is not None:
            parent._up._sides[parent_side] = self
        inner_child = parent._sides[side] = self._sides[1 - side]
        if inner_child:
            inner_child._up = parent
        self._sides[1 - side], self._up, parent._up = parent, parent._up, self
