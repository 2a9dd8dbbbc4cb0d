"""Small site datasets for testing the jobs. All people, titles and reviews are fictional."""

from __future__ import annotations

import random
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from scholarweave.plans import limits
from scholarweave.queries import defaults
from scholarweave.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}

LEXICON = [
    ("good", 0.6, 0.5, 1.0, False),
    ("bad", -0.6, 0.7, 1.0, False),
    ("best", 1.0, 0.4, 1.0, False),
    ("stupid", -0.8, 0.9, 1.0, False),
    ("naïve", -0.3, 0.9, 1.0, False),
    ("好用", 0.65, 0.45, 1.0, False),
    ("very", 0.1, 0.2, 1.5, True),
    ("barely", -0.05, 0.3, 0.4, True),
]

_ARTICLES_BY_AUTHOR = {
    1: [101, 102],
    2: [101, 102],
    3: [101, 103],
    4: [103],
    5: [104],
    6: [104],
    7: [105],
}

SMALL_SITE = {
    "authors": [
        (1, "Ann Lee"),
        (2, "Bo Chen"),
        (3, "Cy Park"),
        (4, "Di Anne Leeds"),
        (5, "Ed Moss"),
        (6, "Bo Chen"),
        (7, "Gil Solo"),
        (8, "王 伟"),
    ],
    "articles": [
        (101, "Graph Mining at Scale"),
        (102, "Streaming Graph Joins"),
        (103, "C++ Query Engines"),
        (104, "Topic Models"),
        (105, "Topic Models"),
        (106, "Orphan Note"),
    ],
    "research_fields": [(201, "Databases"), (202, "Machine Learning")],
    "authorships": [
        (author, article, None)
        for author, articles in _ARTICLES_BY_AUTHOR.items()
        for article in articles
    ],
    "article_fields": [
        (201, 101),
        (202, 101),
        (201, 102),
        (201, 103),
        (202, 104),
        (202, 105),
    ],
    "sentiment_lexicon": LEXICON,
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " padded\t",
    "quotes \" and ' and \\ backslash",
    "Vel\nOrrisk",
    "Mel\u2028Orrisk\r",
    "Jose\u0301 Ordel",
    "José Ordel",
    "Жанна 王 🙂",
    "null",
    "nul\x00byte",
    "A. Long, " * 400 + "Nel Orr",
]

EDGE_CASE_REVIEWS = [
    None,
    "",
    " ",
    "good",
    "Good",
    "good and bad",
    "NOT very good!",
    "isn't bad, isn’t bad",
    "very very\r\nbarely best!!\n",
    "never.\rstupid\n\nno barely",
    "one\u2028line, naïve and nai\u0308ve",
    '好用! 🙂 "good" \\ 2good_best',
    "so " * 3000 + "bad",
]


def at(month: int, day: int, hour: int = 0) -> datetime:
    """Return a UTC timestamp in 2024."""
    return datetime(2024, month, day, hour, tzinfo=UTC)


def make_edge_case_site(seed: int = 7) -> dict[str, list[tuple]]:
    """Build a site with nulls, duplicates, colliding and extreme ids, namesakes, hubs and a chain."""
    rng = random.Random(seed)
    ids = [-(2**63), -5, 0, *range(1, 45), 2**32 + 1, 2**63 - 1]
    day_boundaries = [
        at(12, 1),
        at(12, 1) - timedelta(microseconds=1),
        at(7, 1),
        at(6, 30, 23),
    ]
    timestamps = [
        None,
        at(1, 5),
        at(3, 31, 23),
        at(8, 9),
        at(9, 2),
        at(10, 1),
        *day_boundaries,
    ]

    def make_entities(names: Sequence[str | None]) -> list[tuple]:
        return [(id_, names[index % len(names)]) for index, id_ in enumerate(ids)]

    def with_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rng.sample(rows, len(rows) // 5)

    core_ids = ids[:26] + ids[-2:]
    invalid_ids = [None, 999]
    links = [
        (rng.choice(core_ids + invalid_ids), rng.choice(core_ids + invalid_ids))
        for _ in range(45)
    ]
    links += [(ids[0], article) for article in core_ids[:10]]
    links += [(author, 3) for author in core_ids[::2]] + [
        (author, 4) for author in core_ids[::4]
    ]
    links += [
        (author + offset, author) for author in range(23, 31) for offset in (0, 1)
    ]
    links += [(23, 1), (35, 35), (36, 35), (35, 36), (36, 36), (38, 38)]
    organisations = [
        defaults.ORGANISATION,
        None,
        "",
        "a",
        "A",
        "a ",
        "é",
        "研究所",
        "🙂",
        "\uffff",
    ]
    raw_entity_ids = [
        None,
        "",
        "0",
        " 0001 ",
        "+2",
        "-5",
        "3.0",
        "4 4",
        "٣",
        "5\n",
        "9" * 20,
        "999",
    ]
    raw_entity_ids += [str(id_) for id_ in ids[:8] + ids[-2:]]
    return {
        "authors": make_entities(
            [defaults.AUTHOR_NAME, "velna orrisk", *EDGE_CASE_TEXTS]
        ),
        "articles": make_entities(
            [*defaults.TITLES, "C++ graphs", "Cubic graph", *EDGE_CASE_TEXTS]
        ),
        "research_fields": [
            (1, "Optics"),
            (2, "Optics"),
            (3, None),
            (4, ""),
            (5, "Unused"),
        ],
        "authorships": with_duplicates(
            [(*link, rng.choice(timestamps)) for link in with_duplicates(links)]
        ),
        "article_fields": [
            (
                rng.choice([1, 1, 1, 2, 3, 4, *invalid_ids]),
                rng.choice(ids + invalid_ids),
            )
            for _ in range(110)
        ],
        "graph_links": with_duplicates(
            [
                (
                    *rng.choices(organisations, k=2),
                    rng.choice(["cites", "cites", "CITES", None]),
                    rng.choice([None, 0, 9]),
                    rng.choice([None, 3]),
                )
                for _ in range(20)
            ]
            + [
                (defaults.ORGANISATION, "a", "", 1, 1),
                ("a", defaults.ORGANISATION, None, 1, 1),
            ]
        ),
        "review_submissions": with_duplicates(
            [
                (3 * seq, rng.choice(timestamps), text)
                for seq, text in enumerate(EDGE_CASE_REVIEWS * 2)
            ]
        ),
        "stored_reviews": [
            ("", 0.5),
            ("good", -0.1),
            ("bad", -0.2),
            ("kept", 0.0),
            ("Kept ", 1.0),
        ],
        "sentiment_lexicon": LEXICON,
        "search_requests": with_duplicates(
            [
                (request_id, at(2, 2), query, query)
                for request_id, query in enumerate(
                    [None, "", " ", "EL or", "(ed", "c++ graph"]
                )
            ]
        ),
        "page_visits": with_duplicates(
            [
                (
                    visit_id,
                    at(2, 2),
                    rng.choice(
                        ["author", "author", "author", "article", "Author", None]
                    ),
                    rng.choice(raw_entity_ids),
                    rng.choice(["1", "2", "2", None, "3"]),
                )
                for visit_id in range(80)
            ]
        ),
        "imported_authors": make_entities(
            ["Orrisk, V.", "Velna Orisk", *EDGE_CASE_TEXTS]
        ),
        "imported_authorships": with_duplicates(
            [
                (rng.choice(core_ids + invalid_ids), rng.choice(core_ids + invalid_ids))
                for _ in range(30)
            ]
        ),
    }


def make_disconnected_site() -> dict[str, list[tuple]]:
    """Build a site with no co-authors, no submission text and an empty lexicon."""
    return {
        "authors": [(1, defaults.AUTHOR_NAME), (2, None)],
        "articles": [(1, defaults.TITLE), (2, None)],
        "research_fields": [(1, None)],
        "authorships": [(1, 9, None), (None, None, None)],
        "article_fields": [(1, 1), (1, 2)],
        "graph_links": [
            (defaults.ORGANISATION, defaults.ORGANISATION, None, None, None)
        ],
        "review_submissions": [(1, at(1, 1), None)],
        "stored_reviews": [("good", 0.5)],
        "search_requests": [(1, at(1, 1), None, "(")],
        "page_visits": [
            (1, at(1, 1), "author", "1", "2"),
            (2, at(1, 1), "article", "2", None),
        ],
    }


def make_skewed_memberships(seed: int, networks: int = 25) -> list[tuple[int, int]]:
    """Generate disjoint networks with small groups, overlapping large groups and hub members."""
    rng, groups = random.Random(seed), []
    for network in range(networks):
        network_size = rng.choice([15, 30, 70])
        member_ids = range(100 * network, 100 * network + network_size)
        group_sizes = rng.choices(
            [1, 2, 2, 3], k=rng.choice([network_size // 3, network_size])
        )
        group_sizes += [
            rng.randint(5, network_size // 2) for _ in range(rng.choice([0, 1, 2, 4]))
        ]
        groups += [rng.sample(member_ids, group_size) for group_size in group_sizes]
        hubs = member_ids[: rng.choice([0, 1, 2])]
        groups += [
            [hub, other]
            for hub in hubs
            for other in rng.sample(member_ids, network_size // 2)
        ]
    return sorted(
        {(member, group) for group, members in enumerate(groups) for member in members}
    )


def write_rows(path: Path, table: str, rows: Sequence[tuple]) -> None:
    """Write rows as one Parquet file with the schema of an input table."""
    columns = [column.split() for column in SCHEMAS[table].split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_site(folder: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write all input tables to a data directory. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table in SCHEMAS:
        write_rows(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def deliver(input_dir: Path, table: str, rows: Sequence[tuple]) -> None:
    """Atomically add a Parquet file to a stream's input directory."""
    input_dir.mkdir(exist_ok=True)
    name = f"{uuid.uuid4().hex}.parquet"
    write_rows(input_dir / f"_{name}", table, rows)
    (input_dir / f"_{name}").rename(input_dir / name)


@contextmanager
def tight_limits() -> Iterator[None]:
    """Lower the size limits so small datasets exercise the code paths for large and skewed groups."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(limits, "MIN_PARTITIONS_PER_CORE", 0)
        patch.setattr(limits, "ROWS_PER_SLICE", 6)
        patch.setattr(limits, "CROWD_SIZE", 4)
        patch.setattr(limits, "HUB_SIZE", 5)
        patch.setattr(limits, "HUB_MEETINGS_PER_ENTRY", 0)
        patch.setattr(limits, "PROFILES_PER_TILE", 4)
        patch.setattr(limits, "MAX_LISTED_SIZE", 12)
        patch.setattr(limits, "MAX_EDGES_PER_PIECE", 3)
        patch.setattr(limits, "MEMBERSHIPS_PER_CONTRACTION", 20)
        patch.setattr(limits, "NAMES_SEARCHED_FIRST", 40)
        patch.setattr(limits, "QUERY_BYTES_PER_PASS", 200)
        patch.setattr(limits, "MAX_FILTER_KEYS", 2)
        patch.setattr(limits, "MAX_INLINE_WORDS", 3)
        yield
