"""DataFrame-to-DataFrame transformations.

The operators share these schemas:

updates
    ``seq, child_id, parent_id``: valid log rows, with null parents replaced by the root. May
    contain duplicates, which are rows with the same child and ``seq``.
nodes
    ``id, parent_id``: one row per id referenced by an update, with its current parent. The parent
    is null for an id that has only appeared as a parent. The optional ``is_parent`` flag is true
    for at least every node with children, which avoids having to look those nodes up.
lineages
    ``id, lineage``: the ancestors of each node, top-down; null on or below a cycle.

A *top-level node* (*top* in identifiers) has no ancestors: it is directly under the root, is its
own parent, or never appears as a child.
"""
