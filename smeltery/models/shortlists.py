"""Prune recommendation candidates using the top similarity votes and an upper bound on the rest."""

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHORTLIST_SCHEMA = """
    customer_id bigint, proven boolean, owned array<bigint>, partly_read array<bigint>,
    candidates array<struct<product: bigint, votes: bigint>>
"""


@dataclass(frozen=True)
class PopularityHistogram:
    """Buyer counts by rank: ``buyers[i]`` applies to the rank range ending at ``last_ranks[i]``."""

    last_ranks: np.ndarray
    buyers: np.ndarray
    purchases: int
    weight: float

    def score(
        self, votes: np.ndarray, owned_counts: np.ndarray, product: np.ndarray
    ) -> np.ndarray:
        """Compute product scores from similarity votes (scaled by 1e9) and weighted popularity."""
        buyer_counts = self.buyers.take(
            self.last_ranks.searchsorted(product), mode="clip"
        )
        return votes / 1e9 + self.weight * owned_counts * buyer_counts / self.purchases


def shortlist(
    rows: pa.RecordBatch, popularity: PopularityHistogram, count: int
) -> pa.RecordBatch:
    """Return ``candidates`` per customer, guaranteed to include their top ``count`` if ``proven``.

    ``rows`` must be sorted by customer and contain all of each customer's products. Each row has
    the product's top ``neighbours``, its ``votes`` for them, and its largest omitted vote in
    ``unread``. A shortlist is proven if all omitted votes combined cannot move an unseen product
    into the top ``count`` (Fagin et al., 2001).
    """
    customer_ids, buyer_idx, owned_counts = np.unique(
        rows["customer_id"], return_inverse=True, return_counts=True
    )
    owned = rows["product"].to_numpy()
    unread = rows["unread"].fill_null(0).to_numpy()
    unread_bound = np.bincount(buyer_idx, unread)
    catalog_size = popularity.last_ranks[-1]

    def get_offsets(customer_indices: np.ndarray) -> np.ndarray:
        return customer_indices.searchsorted(np.arange(len(customer_ids) + 1))

    # The top ``depth`` best sellers include ``count`` unowned products. A less popular product
    # cannot outrank them without votes.
    depth = count + np.bincount(
        buyer_idx, owned <= count + owned_counts[buyer_idx]
    ).astype(np.int64)
    depth = np.minimum(depth, catalog_size)
    repeated_idx = np.arange(len(customer_ids)).repeat(depth)
    popular_keys = (
        repeated_idx << 32
        | np.arange(len(repeated_idx)) - get_offsets(repeated_idx)[repeated_idx] + 1
    )
    neighbours = rows["neighbours"]
    neighbour_keys = (
        buyer_idx[neighbours.value_parent_indices()] << 32
        | neighbours.flatten().to_numpy()
    )
    all_keys = np.concatenate([neighbour_keys, popular_keys, buyer_idx << 32 | owned])
    owned_penalties = np.full(len(owned), -np.inf)
    unique_keys, key_idx = np.unique(all_keys, return_inverse=True)
    votes = np.bincount(
        key_idx,
        np.hstack(
            [rows["votes"].flatten(), np.zeros(len(repeated_idx)), owned_penalties]
        ),
    )
    (customer, product), votes = (
        np.divmod(unique_keys[votes >= 0], 2**32),
        votes[votes >= 0],
    )

    lower_bound, upper_bound = popularity.score(
        votes + [[0], [1]] * unread_bound[customer], owned_counts[customer], product
    )
    sorted_lower_bounds = lower_bound[np.lexsort([-lower_bound, customer])]
    offsets = get_offsets(customer)
    has_enough = np.diff(offsets) >= max(count, 1)
    threshold = np.full(len(customer_ids), -np.inf)
    threshold[has_enough] = sorted_lower_bounds[offsets[:-1][has_enough] + count - 1]
    max_unseen_score = popularity.score(unread_bound, owned_counts, depth + 1)
    proven = (
        (unread_bound == 0) | (depth == catalog_size) | (max_unseen_score < threshold)
    )
    keep_mask = proven[customer] & (upper_bound >= threshold[customer])
    candidates = pa.record_batch(
        {"product": product[keep_mask], "votes": votes[keep_mask].astype(np.int64)}
    )
    to_list_array = pa.ListArray.from_arrays
    return pa.record_batch(
        {
            "customer_id": customer_ids,
            "proven": proven,
            "owned": to_list_array(get_offsets(buyer_idx), owned),
            "partly_read": to_list_array(
                get_offsets(buyer_idx[unread > 0]), owned[unread > 0]
            ),
            "candidates": to_list_array(
                get_offsets(customer[keep_mask]), candidates.to_struct_array()
            ),
        }
    )
