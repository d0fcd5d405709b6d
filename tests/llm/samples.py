"""Helpers for building small test corpora. All words, languages and documents are synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "aa": "ta te ti to ka ke ki ko na ne ni no".split(),
    "bb": "bru bla spö sch ung lich ver ach ßen grü".split(),
    "cc": "да ро ми ско ве пу ли жен ост".split(),
}
DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "id_key text_key _id_key results row node root group tie seeds repeats n_words copies spans"
    " redacted contaminated score x cohort kept start length ids folder own licence origin block"
).split()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, num_words: int, lang: str = "aa") -> str:
    """Generate seeded random words, split into sentences and lines."""
    rng, parts = random.Random(f"{seed}"), []
    for _ in range(num_words):
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.choice([1, 2, 3, 3, 4, 4])))
        parts.append(word.capitalize() if not parts or "." in parts[-1] else word)
        parts.append(rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0])
    return "".join(parts[:-1])


def replace_random_words(text: str, num_edits: int, seed) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng = random.Random(f"{seed}")
    words = words_of(text)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    records = [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENTS_SCHEMA)
    ).coalesce(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def make_edge_case_rows() -> list[tuple]:
    """Build duplicate rows, null or duplicate ids, and null, empty, blank, Unicode or long text."""
    return [
        (-5, None),
        (1001, ""),
        (1002, " \t\r\n\v\f "),
        (1003, "one"),
        (1004, "naïve café\u00a0漢字 😀\x00 \u2028 <|endoftext|>  end \n"),
        (1005, "x" * 5000),
        (1006, generate_text("long", 160_000)),
        (None, generate_text("no id", 60)),
        (None, None),
        *[(1007, generate_text("twice", 70))] * 2,
        (1008, generate_text("first of one id", 60)),
        (1008, generate_text("second of one id", 60)),
        (2**62, generate_text("last", 55)),
    ]
