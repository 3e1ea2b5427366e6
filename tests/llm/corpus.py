"""Small test corpora. All text is synthetic."""

import random
import re
import string

import pyarrow as pa
from tokenizers import Tokenizer

from rare_events.llm.tokenization import Vocabulary
from tests import support

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key row others own kept size offset hash node removed turn shard _salt a.b".split()
)
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def generate_text(
    seed, num_words: int, alphabet: str = "aeioulmnrst", per_line: int = 12
) -> str:
    """Generate lines of random words, each line ending with a full stop."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[i : i + per_line]) + "." for i in range(0, num_words, per_line)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column, empty and very long texts, ties and duplicates."""
    return [
        (900, None, "en", "a"),
        (901, "", None, None),
        (902, " \t\r\n\x0b\x0c\n", "en", ""),
        (903, "one", "en", "a"),
        (904, "12 + 34", "en", "b"),
        (
            905,
            "Äİs\u00a0ΟΣ \u2003 語 😀 e\u0301 \x1c\x85 it's\n\n<|endoftext|>\0",
            "de",
            "é",
        ),
        (906, generate_text("long", 60_000), "en", "b"),
        (907, "x" * 50_000, "en", "b"),
        (908, generate_text("twice", 80), "en", None),
        (908, generate_text("twice", 80), "en", None),
        (908, generate_text("same id", 80), "en", "a"),
        (None, generate_text("no id", 80), "en", "a"),
        (None, None, None, None),
        (-5, generate_text("tie", 30), "en", "b"),
        (2**40, generate_text("tie", 30), "en", "b"),
    ]


def table(rows: list[tuple]) -> pa.Table:
    """Build a `documents` table from tuples of id, text and optionally language and source."""
    base_table = pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA
    )
    lengths = [None if row[1] is None else len(row[1]) for row in rows]
    return base_table.append_column("n_chars", pa.array(lengths, pa.int64()))


def make_documents_df(spark, rows: list[tuple], num_partitions: int = 3):
    """Build a repartitioned documents DataFrame with extra columns to expose name conflicts."""
    arrow_table = table(rows)
    for name in CONFLICTING_COLUMNS:
        arrow_table = arrow_table.append_column(
            name, pa.array([name] * len(rows), pa.string())
        )
    return spark.createDataFrame(arrow_table).repartition(num_partitions)


def token_ids(vocabulary: Vocabulary, texts: list[str | None]) -> list[list[int]]:
    """Encode each full text directly with the tokenizer and append the end-of-text id."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, vocabulary.end_id] for encoding in encodings]


def small_arrow_batches(spark):
    """Temporarily reduce the Arrow batch size so that each task receives many batches."""
    return support.settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}
    )
