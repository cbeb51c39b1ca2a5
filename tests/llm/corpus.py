"""Small test corpora. All words, toxic terms and addresses in these tests are synthetic."""

import random
import re

import pandas as pd
import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "label": pa.int32()})
SYLLABLES = [
    "ba",
    "de",
    "fi",
    "go",
    "ku",
    "la",
    "me",
    "ni",
    "po",
    "ru",
    "sa",
    "te",
    "vö",
    "ñi",
]
TOXIC_WORDS = ["zorkface", "zorkhead", "zorkling", "grubwit"]

# Null and blank texts, unusual whitespace, non-BMP characters, a null ID and a duplicate row.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "x"),
    (9005, "ÀB cd  Ef\x1cgh\x85ij 😀 \x00"),
    (9006, "12 + 34 = 46 !"),
    (None, "a row without an id"),
    (9007, "the same row twice"),
    (9007, "the same row twice"),
]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, n_words, syllables=SYLLABLES):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def insert_words(text, new_words, seed=0):
    """Return the text with the given words inserted at random positions."""
    rng, words = random.Random(seed), text.split()
    for word in new_words:
        words.insert(rng.randrange(len(words) + 1), word)
    return " ".join(words)


def generate_toxic_text(seed, n_words):
    toxic_words = random.Random(seed).choices(TOXIC_WORDS, k=2 + n_words // 50)
    return insert_words(generate_text(seed, n_words), toxic_words, seed)


def generate_long_rows():
    """Return one row with enough words to span several batches and one with a single very long word."""
    return [(9101, generate_text(9101, 150_000)), (9102, "ab" * 100_000)]


def table(spark, rows, schema=DOCUMENT_SCHEMA):
    columns = list(zip(*rows)) or [[] for _ in schema]
    return spark.createDataFrame(
        pa.table([list(column) for column in columns], schema=schema)
    )


def with_conflicting_columns(df, *names):
    """Add string columns containing their own names, including one whose name needs escaping."""
    names = [*names, "odd.`name"]
    return df.selectExpr(
        "*", *[f"'{name}' AS `{name.replace('`', '``')}`" for name in names]
    )


def assert_columns_preserved(result, *names):
    """Assert that an operator left the columns added by :func:`with_conflicting_columns` unchanged."""
    assert len(set(result.columns)) == len(result.columns)
    for name in [*names, "odd.`name"]:
        assert set(result[name]) == {name}


def collect_as_pandas(df):
    return df.toArrow().to_pandas(integer_object_nulls=True)


def read_sample_table(data_dir, name):
    return pd.read_parquet(f"{data_dir}/{name}.parquet")
