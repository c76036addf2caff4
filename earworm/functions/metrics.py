"""Per-list ranking metrics computed from `hit_ranks`, the ascending ranks of the relevant items in the list.

`n_relevant` is the number of possible hits. Metrics are 0 when there are no relevant items.
"""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, get, least, lit, log2, transform

from earworm.functions.scores import ratio_or_zero


def hits_at_k(hit_ranks: Column, k: Column) -> Column:
    """Return the hit ranks within the top `k`."""
    return F.filter(hit_ranks, lambda rank: rank <= k)


def ndcg(hit_ranks: Column, n_relevant: Column, max_k: int) -> Column:
    """Return the discounted cumulative gain (DCG) divided by the ideal DCG for at most `max_k` items."""
    dcg = aggregate(hit_ranks, lit(0.0), lambda acc, rank: acc + 1.0 / log2(rank + 1))
    ideal_dcgs = np.concatenate([[0.0], np.cumsum(1.0 / np.log2(np.arange(max_k) + 2))])
    return ratio_or_zero(
        dcg, get(lit(ideal_dcgs), least(n_relevant, lit(max_k)).cast("int"))
    )


def average_precision(hit_ranks: Column, n_relevant: Column) -> Column:
    """Sum the precision at each hit and divide by `n_relevant`."""
    precisions = transform(hit_ranks, lambda rank, hit_idx: (hit_idx + 1) / rank)
    return ratio_or_zero(
        aggregate(precisions, lit(0.0), lambda acc, precision: acc + precision),
        n_relevant,
    )
