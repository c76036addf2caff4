"""Per-user streaming tables.

State is stored in the output table itself. Unlike a per-user stateful function, this allows map-side
aggregation before the shuffle, so a skewed user with a third of all listens does not overload one task.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    get,
    lit,
    sort_array,
    struct,
)

from earworm.columns import LISTENS, MODEL, PLAYED_AT, TRACK, TRACKS, USER
from earworm.functions import metrics
from earworm.operators import evaluation
from earworm.operators.evaluation import HIT_RANKS, N_TRACKS
from earworm.operators.expansion import explode_distinct_values
from earworm.operators.ranking import top_n_per_group
from earworm.operators.submissions import filter_valid_submissions
from earworm.sources.scratch import materialize
from earworm.streaming.live_table import StreamingKeyedTable


class StreamingUserWarmup(StreamingKeyedTable):
    """Each user's listen count, cold-start status and the time at which they reached `min_listens`."""

    keys = (USER,)

    def __init__(self, spark: SparkSession, folder: str, min_listens: int):
        super().__init__(spark, folder)
        self.min_listens = min_listens

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(col(USER).isNotNull()).select(USER, PLAYED_AT)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        # Late-arriving listens can change `warm_at`, so store the earliest `min_listens` timestamps instead.
        earliest_df = top_n_per_group(
            batch_df.filter(col(PLAYED_AT).isNotNull()),
            [USER],
            [PLAYED_AT],
            self.min_listens,
        )
        counts_df = batch_df.groupBy(USER).agg(count("*").alias(LISTENS))
        timestamps_df = earliest_df.select(USER, array(PLAYED_AT).alias("earliest"))
        union_df = counts_df.unionByName(timestamps_df, allowMissingColumns=True)
        if self.table.exists():
            union_df = union_df.unionByName(self.table.rows_of(counts_df.select(USER)))
        earliest = F.slice(
            sort_array(flatten(collect_list("earliest"))), 1, self.min_listens
        )
        self.table.upsert(
            union_df.groupBy(USER).agg(
                F.sum(LISTENS).alias(LISTENS), earliest.alias("earliest")
            ),
            label,
        )

    def read(self) -> DataFrame:
        return self.table.read().select(
            USER,
            LISTENS,
            (col(LISTENS) < self.min_listens).alias("is_cold"),
            get("earliest", self.min_listens - 1).alias("warm_at"),
        )


class StreamingListScores(StreamingKeyedTable):
    """Hits and NDCG for each submitted model and each user with listens so far.

    An auxiliary table records the batch in which each user first played each track. Only a batch's first
    plays are matched against the recommendations, and their hits are merged with the existing hits.
    """

    keys = (MODEL, USER)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        catalogue: DataFrame,
        submissions: DataFrame,
        k: int,
    ):
        super().__init__(spark, folder)
        self.first_plays = self.side_table("first_plays", [USER, TRACK])
        self.catalogue = catalogue
        self.lists = materialize(
            filter_valid_submissions(submissions).select(MODEL, USER, TRACKS)
        )
        self.models = materialize(submissions.select(MODEL).distinct())
        self.k = k

    def apply(self, batch_df: DataFrame, label: str) -> None:
        new_df = plays_df = materialize(
            evaluation.build_ground_truth(batch_df, self.catalogue)
        )
        if self.first_plays.exists():
            # An interrupted attempt at this batch may have recorded its plays already.
            existing_df = self.first_plays.rows_of(plays_df.select(USER, TRACK)).filter(
                col("batch") != label
            )
            new_df = materialize(plays_df.join(existing_df, [USER, TRACK], "left_anti"))
        self.first_plays.upsert(
            new_df.dropna(subset=TRACK).select(USER, TRACK, lit(label).alias("batch")),
            label,
        )
        users_df = new_df.select(USER).distinct()
        recs_df = self.lists.join(users_df, USER, "left_semi")
        delta_df = evaluation.match_recommendations(
            explode_distinct_values(new_df, self.models, MODEL),
            recs_df,
            self.k,
            [MODEL],
        )
        self.table.upsert(
            self._added_to_saved(
                delta_df.select(MODEL, USER, N_TRACKS, HIT_RANKS), users_df
            ),
            label,
        )

    def _added_to_saved(self, delta_df: DataFrame, users_df: DataFrame) -> DataFrame:
        if not self.table.exists():
            return delta_df
        existing_df = self.table.rows_of(users_df).select(
            MODEL, USER, struct(N_TRACKS, HIT_RANKS).alias("saved")
        )
        return delta_df.join(existing_df, [MODEL, USER], "left").select(
            MODEL,
            USER,
            (col(N_TRACKS) + coalesce(col("saved")[N_TRACKS], lit(0))).alias(N_TRACKS),
            sort_array(
                concat(HIT_RANKS, coalesce(col("saved")[HIT_RANKS], array()))
            ).alias(HIT_RANKS),
        )

    def read(self) -> DataFrame:
        ndcg = metrics.ndcg(col(HIT_RANKS), col(N_TRACKS), self.k)
        return self.table.read().select(
            MODEL, USER, N_TRACKS, evaluation.hits(), ndcg.alias("ndcg")
        )
