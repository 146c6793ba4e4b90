"""Test helpers for the corpus operators. All text in these tests is synthetic."""

from __future__ import annotations

import random
import re

import duckdb
import pyarrow.parquet as pq

from tallyhouse.sources.tables import table_path
from tests.support import nulls_first

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators themselves use, for testing name collisions.
CLASHING_COLUMNS = (
    "block cell class_id common copies document host ids kept kind language lines n_tokens node origin path rank "
    "removed_lines repeats row rule score sections size spans target threshold toxic value weight words"
).split()

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu".split()
_COMMON_WORDS = "the the the of of and to a in is".split()


def prose(seed: int, words: int = 120, per_line: int = 12) -> str:
    """Generate sentences of common and synthetic words, one per line. Different seeds produce no shared lines."""
    rng = random.Random(seed)

    def random_word() -> str:
        return (
            rng.choice(_COMMON_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )

    tokens = [random_word() for _ in range(words)]
    return "\n".join(
        " ".join(tokens[i : i + per_line]).capitalize() + "."
        for i in range(0, words, per_line)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def read_input_rows(folder: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(table_path(folder, table_name), columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def fetch_sql_rows(query: str, folder: str) -> list[tuple]:
    with duckdb.connect() as conn:
        for table_name in ("documents", "pages"):
            conn.read_parquet(table_path(folder, table_name)).create_view(table_name)
        return sorted(conn.sql(query).fetchall(), key=nulls_first)


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=nulls_first)


# Covers null and duplicate ids, a duplicate row, and null, empty, blank, one-word, non-ASCII and very long texts.
EDGE_CASE_DOCUMENTS = [
    (None, prose(1)),
    (1, prose(2)),
    (1, prose(3)),
    (2, prose(4)),
    (2, prose(4)),
    (3, None),
    (4, ""),
    (5, " \t\r\n\x0b\x0c "),
    (6, "word"),
    (7, "  Zoë\u00a0naïve 𝒜 日本語のテキスト▁x  ▁ \x00 <s> ﬁn\r\n\n🙂 "),
    (-8, prose(5, words=60_000)),
    (2**40, "a" * 200_000),
]
