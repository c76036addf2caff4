"""Small synthetic input tables covering edge cases and skewed keys."""

import random
from collections.abc import Collection
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow.parquet as pq

from earworm.sources.tables import LISTEN_SCHEMA, UPDATE_SCHEMA
from tests.support import create_arrow_table

TRACK_SCHEMA = "recording_msid string, recording_mbid string, artist_name string, track_name string"
LIST_SCHEMA = "user_id bigint, model_name string, recommendations array<struct<track_string_id: string, rating: float>>"
REQUEST_SCHEMA = "request_id bigint, user_id bigint, n_recommendations int"

RADIO, OMNIVORE, TRACKLESS, UNDATED = 7, 8, 9, 10
# 100 sorts before 99 as a string, and the extreme values overflow 32-bit integers.
TRAIN_USERS = [-(2**63), -1, 0, 99, 100, 2**40, 2**63 - 1, *range(20, 43)]
COLD_START_USERS = [500, 501, 502, 503]

HIT = "hit"
SONGS = [f"song{index:03}" for index in range(170)]
# The last two IDs sort differently in UTF-8 and UTF-16.
EDGE_CASE_RECORDINGS = [
    "",
    "torn",
    "blank-id",
    "blank-id-too",
    "mb004",
    "～",
    "\U0001f3b5",
]
UNKNOWN_RECORDINGS = [None, "HIT", " hit", "added-later", "x" * 3000]
MONTHS = [
    datetime(1969, 12, 31),
    datetime(2023, 1, 31),
    datetime(2023, 2, 1),
    datetime(2023, 6, 15),
]


def _make_canonical_id(index: int) -> str | None:
    return None if index % 3 == 0 else f"mb{index // 2:03}"


def _make_tracks() -> list[tuple]:
    songs = [
        (song, _make_canonical_id(i), f"Band {i % 5}", f"Tune {i % 31}")
        for i, song in enumerate(SONGS)
    ]
    aliases = [(f"spelling{index}", "mb-hit", "Star", "Hit") for index in range(60)]
    chain = [
        (f"link{i:02}", f"chain{(i + offset) * 7 % 13}", None, None)
        for i in range(12)
        for offset in (0, 1)
    ]
    return [
        *songs,
        *aliases,
        *chain,
        *[(HIT, "mb-hit", "Star", "Hit")] * 70,
        *[(f"bootleg{index}", None, " ＳＴＡＲ", "hit ") for index in range(45)],
        ("", None, "", ""),
        ("torn", "mb-z", "Zed", None),
        ("torn", "mb-a", "Straße", "Café"),
        ("torn", "mb-a", None, "Café"),
        ("torn", None, "Zed", "Other"),
        ("blank-id", "", "Star", "Hit"),
        ("blank-id-too", "", "straße", "CAFÉ"),
        ("mb004", None, " \t", "Hit"),
        ("two-names", None, "Band 1", "Tune 1"),
        ("two-names", None, "Band  2", "tune 2"),
        ("one-id-twice", None, "Band 4", "Tune 4"),
        ("one-id-twice", "", "Band 0", "Tune 5"),
        ("found-without-msid", None, "ghost", "ﬁnale"),
        (None, "mb-ghost", "Ghost", "Finale"),
        (None, None, "Nobody", "Nothing"),
        ("～", None, "Strasse", "Café"),
        ("\U0001f3b5", None, "Star", "Hit!"),
    ]


def _make_listens(
    rng: random.Random, users: list[int], days: list[datetime], size: int
) -> list[tuple]:
    def sample_timestamp() -> datetime | None:
        return (
            None
            if rng.random() < 0.04
            else rng.choice(days) + timedelta(seconds=rng.choice([0, 1, 60, 86399]))
        )

    def sample_recording(user: int | None) -> str | None:
        preferred = SONGS[(user or 0) % 2 :: 2]
        return rng.choice(
            rng.choices(
                [preferred, preferred[:12], EDGE_CASE_RECORDINGS, UNKNOWN_RECORDINGS],
                [8, 8, 1, 1],
            )[0]
        )

    listeners = rng.choices([*users, None], k=size)
    rows = [(user, sample_recording(user), sample_timestamp()) for user in listeners]
    rows += [
        (RADIO, sample_recording(None), sample_timestamp()) for _ in range(size // 2)
    ]
    rows += [(user, HIT, sample_timestamp()) for user in listeners[: size // 2]]
    rows += [(RADIO, HIT, days[-1])] * (size // 3)
    rows += [(TRACKLESS, msid, sample_timestamp()) for msid in UNKNOWN_RECORDINGS]
    rows += [(UNDATED, song, None) for song in SONGS[:6]]
    return [*rows, *rows[:20], (None, None, None)]


def _make_train_listens(rng: random.Random) -> list[tuple]:
    heavy_user_rows = [
        (OMNIVORE, msid, MONTHS[1]) for msid in (*SONGS, *EDGE_CASE_RECORDINGS, HIT)
    ]
    short_history_rows = [
        (60 + count, song, MONTHS[2]) for count in range(1, 7) for song in SONGS[:count]
    ]
    null_user_rows = [(None, SONGS[5], datetime(2023, 4, 2))] * 30
    latest_row = (None, "unknown-but-latest", datetime(2023, 7, 1))
    return [
        *_make_listens(rng, TRAIN_USERS, MONTHS, 900),
        *heavy_user_rows,
        *short_history_rows,
        *null_user_rows,
        latest_row,
    ]


def _make_test_listens(rng: random.Random, train_rows: list[tuple]) -> list[tuple]:
    users = [*TRAIN_USERS[:-4], *COLD_START_USERS, *range(61, 67)]
    heavy_user_rows = [(OMNIVORE, song, datetime(2023, 11, 2)) for song in SONGS]
    unmatched_cold_start_row = (504, "HIT", None)
    return [
        *_make_listens(rng, users, [datetime(2023, 11, 1)], 400),
        *heavy_user_rows,
        unmatched_cold_start_row,
        *train_rows[:5],
    ]


def _make_updates() -> list[tuple]:
    earlier_ts = datetime(2023, 11, 1)
    later_ts = datetime(2023, 12, 1)
    rows = [
        (1, SONGS[0], "mb-new", "A", "resolved", earlier_ts),
        (2, SONGS[1], None, None, "withdrawn", earlier_ts),
        (3, SONGS[2], "mb-hit", "A", "newer, but received first", later_ts),
        (4, SONGS[2], "mb-stale", "A", "older, but received last", earlier_ts),
        (5, SONGS[4], "mb-loses-tie", "A", "", later_ts),
        (6, SONGS[4], "mb005", "A", "wins the tie", later_ts),
        (7, SONGS[10], "mb002", "A", "swaps with the last", later_ts),
        (8, SONGS[7], _make_canonical_id(7), "A", "changes nothing", later_ts),
        (9, "added-later", "", "A", "inserted", earlier_ts),
        (10, None, "mb-nobody", "A", "lacks its recording", later_ts),
        (11, "torn", "mb-z", "A", "takes a key that had lost", later_ts),
        *[
            (100 + index, HIT, f"mb-hit{index % 3}", "Star", "Hit", earlier_ts)
            for index in range(50)
        ],
    ]
    return [*rows, *rows[:3]]


def _lists(rng: random.Random) -> list[tuple]:
    keys = sorted(
        {_make_canonical_id(index) or song for index, song in enumerate(SONGS)}
        | {"mb-hit", "", "uncatalogued"}
    )

    def sample_recommendations(length: int) -> list[tuple]:
        return [(key, rng.randint(-8, 8) / 4) for key in rng.sample(keys, length)]

    return [
        *[
            (user, model, sample_recommendations(rng.choice([3, 30, 120])))
            for user in TRAIN_USERS[2:]
            for model in ("alpha", "Beta")
        ],
        *[(RADIO, "alpha", sample_recommendations(110))] * 45,
        (OMNIVORE, "alpha", sample_recommendations(120)),
        (
            RADIO,
            "Beta",
            [
                None,
                (None, 1.0),
                (None, 2.0),
                ("mb-hit", nan),
                ("mb000", None),
                ("mb001", inf),
                ("", -inf),
            ],
        ),
        (500, "alpha", None),
        (501, "alpha", []),
        (502, "alpha", [("mb-hit", 2.0), ("mb000", 2.0)]),
        (503, "alpha", [None]),
        (500, "Beta", [("mb-hit", 3e38), ("mb-z", -3e38), ("mb-ghost", 0.0)]),
        (502, "only refused", [("mb-hit", 1.0), ("mb000", 0.5), ("mb-hit", 0.2)]),
        (4040, "no test users", sample_recommendations(5)),
    ]


def _make_requests() -> list[tuple]:
    requests = [
        (RADIO, length)
        for length in (None, 0, -1, 1, 100, 101, 2**31 - 1, -(2**31), *range(2, 50))
    ]
    requests += [(None, 5), (None, None), (4040, 3), (TRACKLESS, 3), (2**63 - 1, 7)]
    rows = [(request_id, *request) for request_id, request in enumerate(requests)]
    return [*rows, *rows[:4]]


def _make_embeddings(rng: random.Random) -> list[tuple]:
    vectors = [
        [rng.gauss(0, scale) for _ in range(64)]
        for scale in (1, 0.1, 0.001)
        for _ in range(30)
    ]
    invalid_vectors = [
        None,
        [],
        [1.0] * 63,
        [1.0] * 65,
        *([value, *[1.0] * 63] for value in (None, nan, inf)),
    ]
    vectors += [vectors[0]] * 45 + [[0.0] * 64] * 2 + invalid_vectors
    return list(zip(rng.sample(range(-500, 500), len(vectors)), vectors))


def write_tables(output_dir: Path, empty: Collection[str] = ()) -> Path:
    """Write all input tables to `output_dir` as Parquet. Tables listed in `empty` have no rows."""
    rng = random.Random(0)
    train_rows = _make_train_listens(rng)
    tables = {
        "interactions": (train_rows, LISTEN_SCHEMA),
        "interactions_test": (_make_test_listens(rng, train_rows), LISTEN_SCHEMA),
        "tracks": (_make_tracks(), TRACK_SCHEMA),
        "track_updates": (_make_updates(), UPDATE_SCHEMA),
        "submitted_lists": (_lists(rng), LIST_SCHEMA),
        "list_requests": (_make_requests(), REQUEST_SCHEMA),
        "embeddings": (_make_embeddings(rng), "vec_id bigint, embedding array<float>"),
    }
    for name, (rows, schema) in tables.items():
        shuffled = rng.sample(rows, len(rows))
        pq.write_table(
            create_arrow_table([] if name in empty else shuffled, schema),
            output_dir / f"{name}.parquet",
        )
    return output_dir
