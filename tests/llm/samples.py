"""Small synthetic corpora that cover edge cases."""

from __future__ import annotations

import random
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that collide with the operators' temporary columns or need quoting in SQL.
CLASHING_COLUMNS = (
    "doc_rank",
    "TEXT_HASH",
    "_doc_rank",
    "_place",
    "_computed",
    "_cut",
    "start",
    "end",
    "size",
    "digest",
    "blob",
    "path",
    "line",
    "chunk",
    "bytes",
    "home",
    "host",
    "others",
    "count",
    "weight",
    "a.b",
    "back`tick",
)


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    source: str | None = "web"


def generate_prose(seed: object, n_words: int, words_per_line: int = 12) -> str:
    rng = random.Random(repr(seed))
    syllables = [
        "ka",
        "lo",
        "mi",
        "ne",
        "ru",
        "sa",
        "té",
        "vü",
        "Do",
        "ña",
        "the",
        "ing",
    ]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[i : i + words_per_line])
        for i in range(0, n_words, words_per_line)
    )


def build_edge_case_corpus() -> list[Doc]:
    passage = generate_prose("passage", 200)
    duplicate_text = generate_prose("copied", 400)
    footer = "Subscribe to our newsletter, issue {}"
    docs = [
        Doc(100 + n, f"{generate_prose(n, 60)}\n{footer.format(n)}", "news")
        for n in range(12)
    ]
    docs += [
        Doc(
            200 + n,
            f"{generate_prose((n, 0), 12 * n + 5)}\n{passage}\n{generate_prose((n, 1), 30)}",
            f"s{n}",
        )
        for n in range(4)
    ]
    docs += [Doc(300 + n, duplicate_text, "mirror") for n in range(8)]
    docs += [
        Doc(310, f"{duplicate_text} again"),
        Doc(311, duplicate_text.upper()),
        Doc(312, duplicate_text.replace(" ", "\t ")),
    ]
    return docs + [
        Doc(1, None),
        Doc(2, ""),
        Doc(3, " \t\n\x0b\x0c\r", None),
        Doc(4, "two words", None),
        Doc(-5, generate_prose("long", 30_000)),
        Doc(6, "a" * 20_000),
        Doc(7, "buy now " * 300),
        Doc(
            8,
            "ΟΔΟΣ İstanbul e\u0301 👩\u200d👩\u200d👧 漢字 x\x1cy\x85z \x00 #*$%&|<> it's <|endoftext|>\r\n"
            * 3,
            "ünï",
        ),
        Doc(
            9,
            f"{generate_prose('thin', 15)}\n  SUBSCRIBE to our   newsletter, issue 2025",
            "news",
        ),
        Doc(
            10,
            "\n\n".join(
                [
                    generate_prose("p", 24),
                    generate_prose("q", 24),
                    generate_prose("p", 24),
                    generate_prose("r", 24),
                    generate_prose("q", 24),
                ]
            ),
        ),
        Doc(None, generate_prose("no id", 80)),
        Doc(None, duplicate_text),
        Doc(None, None, None),
        *[Doc(20, generate_prose("repeated row", 90))] * 3,
        *[Doc(400, f"{generate_prose('repeated late row', 30)}\n{passage}")] * 2,
        Doc(21, f"{generate_prose('one', 30)}\n{generate_prose('tie', 120)}"),
        Doc(21, f"{generate_prose('other', 30)}\n{generate_prose('tie', 120)}"),
    ]


def create_docs_df(
    spark: SparkSession, docs: list[Doc], *extra_columns: str
) -> DataFrame:
    """Create a three-partition DataFrame of ``docs``, adding placeholder ``CLASHING_COLUMNS`` and ``extra_columns``."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    df = spark.createDataFrame(
        pa.Table.from_pylist([doc._asdict() for doc in docs], schema)
    ).repartition(3)
    return df.withColumns(
        dict.fromkeys([*CLASHING_COLUMNS, *extra_columns], F.lit("theirs"))
    )


def preserves_clashing_columns(result_df: DataFrame, rows: list) -> bool:
    """Return whether ``CLASHING_COLUMNS`` are unchanged and all column names are unique, ignoring case."""
    column_names = [name.lower() for name in result_df.columns]
    return len(set(column_names)) == len(column_names) and all(
        row[name] == "theirs" for row in rows for name in CLASHING_COLUMNS
    )


def read_sample(data_dir: str) -> list[Doc]:
    return [
        Doc(**row)
        for row in pq.read_table(
            f"{data_dir}/documents.parquet", columns=list(Doc._fields)
        ).to_pylist()
    ]
