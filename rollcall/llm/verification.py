"""Exact Jaccard verification within a tile of a few hundred full sets, producing clusters without listing pairs."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_RARE_MEMBER_THRESHOLD = 16
_COLUMN_BATCH_SIZE = 2048


def intersection_sizes(sets: pa.ListArray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Diagonal entries are not meaningful.

    Sorting by member groups the sets that contain it. Rare members are counted directly for each pair of sets.
    Common members form the columns of an incidence matrix, which is multiplied by its transpose.
    """
    members = sets.flatten().to_numpy()
    num_sets = len(sets)
    order = np.argsort(members)
    members = members[order]
    set_ids = pc.list_parent_indices(sets).to_numpy()[order]
    codes = np.cumsum(np.append(False, members[1:] != members[:-1]))
    frequencies = np.bincount(codes)[codes]
    intersections = np.zeros((num_sets, num_sets), np.int64)

    is_rare = (frequencies > 1) & (frequencies <= _RARE_MEMBER_THRESHOLD)
    rare_codes = codes[is_rare]
    rare_set_ids = set_ids[is_rare]
    for offset in range(1, min(_RARE_MEMBER_THRESHOLD, num_sets)):
        is_same_member = rare_codes[offset:] == rare_codes[:-offset]
        np.add.at(
            intersections,
            (
                rare_set_ids[offset:][is_same_member],
                rare_set_ids[:-offset][is_same_member],
            ),
            1,
        )
    intersections = intersections + intersections.T

    is_common = frequencies > _RARE_MEMBER_THRESHOLD
    (unique_codes, columns), common_set_ids = (
        np.unique(codes[is_common], return_inverse=True),
        set_ids[is_common],
    )
    for start in range(0, len(unique_codes), _COLUMN_BATCH_SIZE):
        batch = slice(*np.searchsorted(columns, [start, start + _COLUMN_BATCH_SIZE]))
        matrix = np.zeros(
            (num_sets, min(_COLUMN_BATCH_SIZE, len(unique_codes) - start)), np.float32
        )
        matrix[common_set_ids[batch], columns[batch] - start] = 1
        intersections += (matrix @ matrix.T).astype(np.int64)
    return intersections


def spanning_edges(tile: pa.Table, threshold_pct: int) -> pa.Table:
    """Given rows of ``component`` and ``shingles``, return (node, parent) edges linking each component to the
    smallest one reachable within the tile through Jaccard similarities of at least ``threshold_pct`` percent.
    """
    sets = tile["shingles"].combine_chunks()
    components = tile["component"].to_numpy()
    sizes = pc.list_value_length(sets).to_numpy().astype(np.int64)
    is_similar = (100 + threshold_pct) * intersection_sizes(
        sets
    ) >= threshold_pct * np.add.outer(sizes, sizes)
    roots = components.copy()
    is_unvisited = np.ones(len(sets), bool)
    for start in np.argsort(components):
        frontier = np.array([start] if is_unvisited[start] else [], int)
        while len(frontier):
            roots[frontier], is_unvisited[frontier] = components[start], False
            frontier = np.flatnonzero(is_unvisited & is_similar[frontier].any(axis=0))
    return pa.table({"node": components, "parent": roots}).filter(roots < components)
