"""Small synthetic corpora and helpers for the tests."""

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shoptrail.definitions import sql_definition
from shoptrail.sources.tables import create_small_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    kept measures n_words values kinds node bucket cell tile signature content_key copies class_id leads count row copy
    shard offset ids start end item_id score similarity spans hash key size weight group target seed position holder
    words examples phase language lang_pred held_out rank bytes n gram diagonal votes voted template_id label matches
    a_ids groups missing part digest good toxic A E fold number family
""".split()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(seed: int, count: int) -> list[str]:
    """Generate seeded random words that rarely repeat."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiouü"
    ]
    return ["".join(rng.choices(syllables, k=rng.randint(2, 5))) for _ in range(count)]


def text(*parts: Iterable[str]) -> str:
    return " ".join(word for part in parts for word in part)


def apply_random_edits(words: Sequence[str], seed: int, num_edits: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    rng, result = random.Random(seed), list(words)
    for new_word in random_words(10_000 + seed, num_edits):
        index = rng.randrange(len(result))
        result[index : index + 1] = rng.choice(
            [[new_word], [new_word, result[index]], []]
        )
    return result


LONG_TEXT = text(random_words(900, 150_000))

# Covers nulls in every column, empty and very long texts, unusual whitespace, duplicate rows and a duplicate ID.
EDGE_CASE_ROWS = [
    (901, None, "en", "web"),
    (902, "", None, "web"),
    (903, " \t\n\v\f\r ", "en", None),
    (904, "one", "en", "Web"),
    (905, "no break wide \x1c 😀 漢字\n\n漢字\r\n漢字 <b>#1</b> \x00", "en", "é"),
    (906, LONG_TEXT, "en", "books"),
    (907, "x" * 30_000, None, None),
    (908, text(random_words(908, 60)), "en", "web"),
    (908, text(random_words(908, 60)), "en", "web"),
    (909, text(random_words(909, 60)), "en", "web"),
    (909, text(random_words(910, 60)), "en", "web"),
    (None, text(random_words(911, 60)), "en", None),
    (None, None, None, None),
    (-(2**63), text(random_words(912, 25)), "en", "web"),
]


def make_corpus(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a corpus from ``(doc_id, text[, lang[, source]])`` rows, with extra columns to expose name collisions."""
    docs = create_small_df(
        spark, [(*row, *("en", "web")[len(row) - 2 :]) for row in rows], DOCUMENT_SCHEMA
    )
    return docs.coalesce(3).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as sorted tuples, with nulls last."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def run_reference_sql(
    name: str, docs: DataFrame, **extra_tables: DataFrame
) -> list[tuple]:
    """Run the named SQL definition in DuckDB over the documents and any extra tables, and return the sorted rows."""
    with duckdb.connect() as connection:
        for table_name, df in extra_tables.items():
            connection.register(table_name, df.toArrow())
        connection.register(
            "documents", docs.select("doc_id", "text", "lang", "source").toArrow()
        )
        return sort_rows(connection.sql(sql_definition(name)).fetchall())


def make_sliced_array(texts: Iterable[str]) -> pa.Array:
    """Return the texts as a slice of a larger Arrow array, which is how the kernels receive them."""
    return pa.array(["before", *texts, "after"], pa.string())[1:-1]
