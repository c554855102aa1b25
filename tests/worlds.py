"""Builders for small test datasets. All names, titles and malformed lines are synthetic."""

import random
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from airtally.sources.schemas import SCHEMAS

MINUTE = timedelta(minutes=1)
MICROSECOND = timedelta(microseconds=1)


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


class World:
    """Builder for all input tables. By default, each channel's poll series resumes where its last one ended."""

    def __init__(self) -> None:
        self.rows: dict[str, list[tuple]] = {table: [] for table in SCHEMAS}
        self._next_poll: dict[int | None, datetime] = {}

    def channel(
        self, channel_id: int, name: str | None, language: str | None = "en"
    ) -> None:
        self.rows["channels"].append((channel_id, name, language))

    def game(self, game_id: int, title: str | None, *genres: str | None) -> None:
        self.rows["games"].append((game_id, title))
        self.rows["game_genres"] += [(title, genre) for genre in genres]

    def poll(
        self,
        channel_id: int | None,
        game_id: int | None,
        viewers: int | None,
        pulled_at: datetime | None,
        delay: timedelta = 5 * MINUTE,
    ) -> None:
        loaded_at = (pulled_at or at("2024-03-10")) + delay
        self.rows["stream_peeks"].append(
            (channel_id, game_id, viewers, pulled_at, loaded_at)
        )

    def air(
        self,
        channel_id: int | None,
        game_id: int | None,
        viewer_counts: Iterable[int | None],
        start: datetime | None = None,
    ) -> None:
        """Append one poll per viewer count at ten-minute intervals."""
        pulled_at = start or self._next_poll.get(channel_id, at("2024-03-01"))
        for viewers in viewer_counts:
            self.poll(channel_id, game_id, viewers, pulled_at)
            pulled_at += 10 * MINUTE
        self._next_poll[channel_id] = pulled_at

    def lines(self, table: str, lines: Iterable[str | None]) -> None:
        self.rows[table] += enumerate(lines, start=len(self.rows[table]) + 1)

    def write(self, folder: Path) -> Path:
        folder.mkdir(parents=True, exist_ok=True)
        for table, rows in self.rows.items():
            schema = to_arrow_schema(SCHEMAS[table])
            records = [dict(zip(schema.names, row)) for row in rows]
            pq.write_table(
                pa.Table.from_pylist(records, schema), folder / f"{table}.parquet"
            )
        return folder


def make_example_dataset() -> World:
    """Build a dataset of eight channels whose scores can be calculated by hand."""
    dataset = World()
    game_genres = [
        ("Blaster", "FPS"),
        ("Talk", "Non-Gaming"),
        ("Quest", "RPG"),
        ("Racer", "Racing"),
    ]
    for game_id, (title, genre) in enumerate(game_genres, start=1):
        dataset.game(game_id, title, genre)
    for game_id in range(5, 11):
        dataset.game(game_id, f"Indie {game_id}")
    dataset.rows["title_lists"] = [("Blaster", "shooter"), ("Talk", "nongaming")]
    channels = [
        ("spike", "en", [(1, 100, 150), (1, 6000, 6), (2, 120, 60)]),
        ("pair", "de", [(3, 10, 120), (4, 30, 120)]),
        ("tied", "en", [(1, 30, 60), (2, 20, 90), (3, 60, 30), (4, 15, 120)]),
        ("unmapped", "fr", [(5, 40, 96), (6, 60, 96)]),
        ("single", "en", [(3, 50, 240)]),
        ("short", "en", [(3, 50, 90), (4, 70, 90)]),
        ("nolang", None, [(3, 50, 120), (4, 70, 120)]),
        ("wide", "es", [(game_id, 10 * game_id, 24) for game_id in range(1, 11)]),
    ]
    for channel_id, (name, language, schedule) in enumerate(channels, start=1):
        dataset.channel(channel_id, name, language)
        for game_id, viewers, poll_count in schedule:
            dataset.air(channel_id, game_id, [viewers] * poll_count)
    return dataset


def make_edge_case_dataset(seed: int = 0) -> World:
    """Build a compact dataset with nulls, duplicates, ties, non-unique keys and values at every threshold."""
    dataset, rng = World(), random.Random(seed)
    _add_edge_case_games(dataset)
    _add_edge_case_channels(dataset)
    _add_random_channels(dataset, rng)
    _add_edge_case_updates(dataset, rng)
    dataset.lines("genre_upload", _GENRE_LINES)
    dataset.lines("peek_export", _EXPORT_LINES)
    for rows in dataset.rows.values():
        rng.shuffle(rows)
    return dataset


def _add_edge_case_games(dataset: World) -> None:
    dataset.game(1, "Blaster", "FPS")
    dataset.game(2, "Talk", "Chat", "Chat")
    dataset.game(3, "Quest", "RPG", "rpg", None)
    dataset.game(4, "Quest")
    dataset.game(5, None, "Nameless")
    dataset.game(6, "", "")
    dataset.game(7, "BLASTER")
    dataset.game(8, 'Racer, "GT"\r\nEdition ' + "x" * 700, " Racing ")
    # These two titles sort differently by code point than by UTF-16 code unit.
    dataset.game(
        9,
        "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
        "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
    )
    dataset.game(10, "\N{VIDEO GAME}", "\N{VIDEO GAME}")
    dataset.game(11, "Qu\N{LATIN SMALL LETTER E WITH ACUTE}sts", None)
    dataset.game(12, "ゾルミナ")
    dataset.game(13, "T!")
    dataset.game(14, "Never aired", "Puzzle")
    dataset.rows["game_genres"] += [("Tx", "Short"), ("Blastr", "Typo")]
    dataset.rows["title_lists"] = [
        ("Blaster", "shooter"),
        ("Talk", "shooter"),
        ("Talk", "nongaming"),
        ("Quest", "other"),
        ("No such game", "shooter"),
    ]


def _add_edge_case_channels(dataset: World) -> None:
    channels = [
        ("steady", "en", [(1, [50] * 100), (3, [50] * 100)]),
        ("steady too", "is", [(9, [6] * 100), (10, [6] * 100)]),
        ("empty room", "en", [(1, [0] * 100), (3, [0] * 100)]),
        ("failed polls", "en", [(1, [-1] * 100), (3, [-1] * 100)]),
        ("cancels out", "fi", [(1, [-1] * 96), (3, [1] * 96)]),
        ("uncounted", "en", [(1, [None] * 100), (3, [None] * 100)]),
        ("thirty hours", "en", [(1, [5] * 90), (3, [9] * 90)]),
        ("just over", "fi", [(1, [5] * 144), (3, [9] * 19), (7, [7] * 18)]),
        ("twin a", "de", [(7, [10] * 96), (12, [30] * 96)]),
        ("twin b", "de", [(7, [10] * 96), (12, [30] * 96)]),
        (
            "nested spikes",
            "en",
            [(1, [9, 10, 11] * 50 + [30] * 30 + [90] * 25 + [900] * 30)],
        ),
        ("one game", "", [(2, [3, 4] * 150)]),
    ]
    for channel_id, (name, language, schedule) in enumerate(channels, start=100):
        dataset.channel(channel_id, name, language)
        for game_id, viewer_counts in schedule:
            dataset.air(channel_id, game_id, viewer_counts)
    dataset.channel(199, "never live")


def _add_random_channels(dataset: World, rng: random.Random) -> None:
    names = [
        "shared",
        "shared",
        "shared",
        " Shared ",
        "",
        None,
        "n" * 300,
        "\N{VIDEO GAME}",
    ]
    for channel_id in range(-1, 23):
        name = (
            names[channel_id]
            if 0 <= channel_id < len(names)
            else f"channel {channel_id}"
        )
        dataset.channel(
            channel_id, name, rng.choice(["en"] * 6 + ["de", "de", "EN", None])
        )

    poll_intervals = [10 * MINUTE] * 25 + [
        0 * MINUTE,
        MICROSECOND,
        3 * MINUTE,
        30 * MINUTE,
        30 * MINUTE + MICROSECOND,
    ]
    load_delays = [5 * MINUTE] * 9 + [
        -MINUTE,
        60 * MINUTE,
        60 * MINUTE + MICROSECOND,
        timedelta(days=4),
    ]
    for channel_id in [*range(-1, 25), None]:
        game_ids = rng.sample([*range(1, 14), 77, None], 4)
        base_viewers = rng.choice([2, 10, 300])
        for _ in range(120 if channel_id == 0 else rng.choice([3, 18, 26])):
            pulled_at = at("2023-12-10") + rng.randrange(114 * 144) * 10 * MINUTE
            game_id = rng.choice(game_ids)
            for _ in range(rng.randrange(1, 40)):
                game_id = rng.choice(game_ids) if rng.random() < 0.12 else game_id
                typical_viewers = (
                    base_viewers + (game_id or 0) % 5 + rng.randrange(base_viewers)
                )
                viewers = rng.choice(
                    [typical_viewers] * 24
                    + [None, -1, 0, 40 * base_viewers, 40 * base_viewers]
                )
                for _ in range(rng.choice([1] * 30 + [3])):
                    dataset.poll(
                        channel_id, game_id, viewers, pulled_at, rng.choice(load_delays)
                    )
                pulled_at += rng.choice(poll_intervals)
        dataset.poll(channel_id, game_ids[0], base_viewers, None)

    boundaries = [
        "2024-01-02",
        "2024-01-03 08:00",
        "2024-01-21 08:00",
        "2024-03-10 10:00",
    ]
    boundaries += [
        "2024-03-15",
        "2024-03-15 07:00",
        "2024-04-01",
        "2024-04-02",
        "2024-04-02 07:00",
    ]
    for boundary in map(at, boundaries):
        dataset.poll(0, 1, 11, boundary - MICROSECOND, delay=MICROSECOND)
        dataset.poll(0, 3, 12, boundary)


def _add_edge_case_updates(dataset: World, rng: random.Random) -> None:
    poll_times = [
        row[3] for row in dataset.rows["stream_peeks"] if row[0] == 0 and row[3]
    ]
    base_times = [
        pulled_at.replace(microsecond=0) for pulled_at in rng.sample(poll_times, 25)
    ]
    for update_id in rng.sample(range(1000), 160):
        channel_id = rng.choice([0] * 12 + [*range(1, 18), 23, 500, 501])
        operation = rng.choice(["upsert"] * 4 + ["rename", "delete"])
        name = rng.choice(
            [f"channel {channel_id}", f"alias {channel_id // 3}", "", None]
        )
        language = rng.choice(["en", "en", "de", None])
        attributes = (None, None) if operation == "delete" else (name, language)
        changed_at = rng.choice(base_times) + rng.choice([0, 0, 20, 300]) * MINUTE
        update = (update_id, channel_id, operation, *attributes, changed_at)
        dataset.rows["channel_updates"] += [update] * rng.choice([1, 1, 1, 2])


_GENRE_LINES = [
    "\N{BYTE ORDER MARK}Game,Primary Genre\r",
    '"Game","Primary Genre"',
    "Blaster,FPS\r",
    "Quest,Story",
    "Quest,RPG",
    "BLASTER,Arcade\r\r",
    '"A, ""B""", C ',
    '"""",""""""',
    "\N{BYTE ORDER MARK}\N{BYTE ORDER MARK}Twice,Marked",
    "Line\N{LINE SEPARATOR},Separator\N{NEXT LINE}",
    "#Hash,Back\\slash",
    '"' + 'long ""text"" ' * 3000 + '",Long',
    None,
    "",
    "\r",
    " ",
    "One field",
    "One,Two,Three",
    '"Unclosed,Quote',
    'Inner"quote,Genre',
    '"Closed"early,Genre',
    "No genre,",
    '"",No title',
]

_EXPORT_LINES = [
    "channel_id,game_id,viewers,pulled_at\r",
    "0,3,999,2024-04-01 17:00:00-07",
    "0,1,5,2024-04-03 05:10:36.34-07\r",
    "0,1,6,2024-04-03 14:10:36.340000+02",
    "007,,,2024-02-29 23:59:59.999999+14",
    "999999999999999999,1,0,2024-04-04 00:00:00-14",
    "5,1,1,2024-04-04 00:00:00-00",
    None,
    "",
    "\r",
    "1,2,3",
    "1,2,3,2024-04-03 00:00:00+00,",
    ",2,3,2024-04-03 00:00:00+00",
    "1,2,-1,2024-04-03 00:00:00+00",
    "1, 2,3,2024-04-03 00:00:00+00",
    "1,2,\N{ARABIC-INDIC DIGIT THREE},2024-04-03 00:00:00+00",
    "1000000000000000000,2,3,never",
    "1,2,3,",
    "1,2,3,2023-02-29 00:00:00+00",
    "1,2,3,2024-04-31 00:00:00+00",
    "1,2,3,2024-13-01 00:00:00+00",
    "1,2,3,2024-04-03 24:00:00+00",
    "1,2,3,2024-04-03 23:59:60+00",
    "1,2,3,2024-04-03 00:00:00+15",
    "1,2,3,2024-04-03 00:00:00+05:30",
    "1,2,3,2024-04-03 00:00:00",
    "1,2,3,2024-04-03T00:00:00+00",
    "1,2,3,2024-04-03 00:00:00.1234567+00",
    "1,2,3,2024-04-03 00:00:00+00\r\r",
    "1,2,3,2024-04-03 00:00:00+00\n",
]
