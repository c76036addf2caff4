"""User cohorts based on listening history. Counts include raw listens with no catalogue match."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, least, lit, when

from earworm.columns import PLAYED_AT, RECORDING, TRACK, USER
from earworm.operators.catalogue import attach_tracks
from earworm.operators.reports import summary_rows
from earworm.operators.skew import skew_join

IS_TEST = "is_test"
TRAIN_LISTENS = "train_listens"
TEST_LISTENS = "test_listens"
HEAVY_USER_THRESHOLD = 100

_OVERLAP_UNITS = {
    "listen": (USER, RECORDING, PLAYED_AT),
    "user": (USER,),
    "track": (TRACK,),
    "user_track": (USER, TRACK),
}


def union_periods(train: DataFrame, test: DataFrame, *columns: str) -> DataFrame:
    """Union the given `columns` of the training and test listens, adding an `is_test` flag."""
    return train.select(*columns, lit(False).alias(IS_TEST)).unionByName(
        test.select(*columns, lit(True).alias(IS_TEST))
    )


def period_counts() -> list[Column]:
    """Return aggregates that count the rows of each period in the output of `union_periods`."""
    return [
        count_if(~col(IS_TEST)).alias(TRAIN_LISTENS),
        count_if(IS_TEST).alias(TEST_LISTENS),
    ]


def user_activity(train: DataFrame, test: DataFrame) -> DataFrame:
    """Count `train_listens` and `test_listens` for every user in either period."""
    return (
        union_periods(train, test, USER)
        .filter(col(USER).isNotNull())
        .groupBy(USER)
        .agg(*period_counts())
    )


def distinct_users(listens: DataFrame) -> DataFrame:
    return listens.select(USER).filter(col(USER).isNotNull()).distinct()


def find_cold_start_users(
    train: DataFrame, test: DataFrame, min_listens: int = 1
) -> DataFrame:
    """Return test users with fewer than `min_listens` training listens, along with their `train_listens` count."""
    is_cold_start = (col(TEST_LISTENS) > 0) & (col(TRAIN_LISTENS) < min_listens)
    return user_activity(train, test).filter(is_cold_start).select(USER, TRAIN_LISTENS)


def filter_to_cold_start_users(df: DataFrame, train: DataFrame) -> DataFrame:
    """Keep only rows whose user has no training listens."""
    return skew_join(
        df.filter(col(USER).isNotNull()), distinct_users(train), USER, "left_anti"
    )


def with_train_listens(per_user: DataFrame, train: DataFrame) -> DataFrame:
    """Add `train_listens` to a DataFrame with few rows per user."""
    train_counts = train.groupBy(USER).agg(count("*").alias(TRAIN_LISTENS))
    return per_user.join(train_counts, USER, "left").fillna(0, [TRAIN_LISTENS])


def activity_bucket(min_listens: int) -> Column:
    """Bucket `train_listens` as none, sparse (below `min_listens`), regular or heavy."""
    listens = col(TRAIN_LISTENS)
    return (
        when(listens == 0, "none")
        .when(listens < min_listens, "sparse")
        .when(listens < HEAVY_USER_THRESHOLD, "regular")
        .otherwise("heavy")
    )


def cohort_sizes(train: DataFrame, test: DataFrame) -> DataFrame:
    """Count users and listens in the train, test, returning, cold_start and lapsed cohorts."""
    in_train = col(TRAIN_LISTENS) > 0
    in_test = col(TEST_LISTENS) > 0
    cohort_conditions = {
        "train": in_train,
        "test": in_test,
        "returning": in_train & in_test,
        "cold_start": ~in_train,
        "lapsed": ~in_test,
    }

    def sum_if(column: str, condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col(column))), lit(0))

    return summary_rows(
        user_activity(train, test),
        [
            {
                "cohort": lit(cohort),
                "users": count_if(condition),
                TRAIN_LISTENS: sum_if(TRAIN_LISTENS, condition),
                TEST_LISTENS: sum_if(TEST_LISTENS, condition),
            }
            for cohort, condition in cohort_conditions.items()
        ],
    )


def compute_split_overlap(
    train: DataFrame, test: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Count distinct test listens, users, tracks and user-track pairs, and how many also appear in training."""
    listens = attach_tracks(
        union_periods(train, test, USER, RECORDING, PLAYED_AT),
        catalogue,
        keep_unmatched=True,
    )
    columns = (USER, RECORDING, PLAYED_AT, TRACK)

    def in_grouping_set(keys: tuple[str, ...]) -> Column:
        """Check that a row belongs to the grouping set `keys` and that none of those keys is null."""
        grouping_id = sum(
            2**bit for bit, name in enumerate(reversed(columns)) if name not in keys
        )
        return (col("rolled_up") == grouping_id) & least(
            *(col(name).isNotNull() for name in keys), lit(True)
        )

    group_counts = (
        listens.groupingSets(list(_OVERLAP_UNITS.values()), *columns)
        .agg(F.grouping_id().alias("rolled_up"), *period_counts())
        .filter(col(TEST_LISTENS) > 0)
    )
    return summary_rows(
        group_counts,
        [
            {
                "unit": lit(name),
                "in_test": count_if(in_grouping_set(keys)),
                "also_in_train": count_if(
                    in_grouping_set(keys) & (col(TRAIN_LISTENS) > 0)
                ),
            }
            for name, keys in _OVERLAP_UNITS.items()
        ],
    )
