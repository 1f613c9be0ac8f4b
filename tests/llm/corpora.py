"""Small corpora shared across test modules. All texts, including edge cases, are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema

from lakemart.sources.frames import as_schema

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "  padded\twith \r\n\n white  space ",
    "no\u00a0break\u2003em\u0085next\u3000wide \x1c\x1f \x00 zero",
    "ÉCOLE école İstanbul ß 漢字 かな 🙂🙂 \U0001f9ff e\u0301",
    "it's  <|endoftext|> they'll\n\n<|endoftext|>\n\n<s> 1,234.5 \u00a0 x\u00a0  y",
    "line\nline\n line\n\n\nline\r\n#*$%&|<>\n\n",
)

# Names that collide with the operators' internal columns.
COLLIDING_COLUMN_NAMES = (
    *(
        "key",
        "rest",
        "size",
        "taken",
        "weight",
        "party",
        "left",
        "ranges",
        "windows",
        "n_words",
    ),
    *(
        "kept",
        "votes",
        "fingerprint",
        "component_id",
        "ids",
        "score",
        "label",
        "code",
        "rank",
    ),
    *(
        "record",
        "place",
        "host",
        "verdict",
        "_row",
        "_salt",
        "_slice",
        "a.b",
        "with space",
    ),
)

_SYLLABLES = "th er on an re he in ed nd ha at en es of or nt ea ti to it".split()


def table(spark, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with exactly the given values."""
    arrow_schema = to_arrow_schema(as_schema(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def documents(spark, texts: Sequence[str | None], ids=None, sources=None) -> DataFrame:
    ids = range(len(texts)) if ids is None else ids
    sources = ["web"] * len(texts) if sources is None else sources
    rows = zip(ids, texts, sources, strict=True)
    document_rows = [(n, t, None, s, None if t is None else len(t)) for n, t, s in rows]
    return table(spark, DOCUMENT_SCHEMA, document_rows)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(f"own {name}") for name in COLLIDING_COLUMN_NAMES})


def words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(count: int, seed: int) -> str:
    """Generate text with ten words per sentence and four sentences per line."""
    separators = {39: ".\n", 29: ". ", 19: ". ", 9: ". "}
    return "".join(
        (word if i % 10 else word.title()) + separators.get(i % 40, " ")
        for i, word in enumerate(words(count, seed))
    ).rstrip()


def junk(count: int, seed: int) -> str:
    """Generate low-quality text. The seed selects all caps, markup, a menu or repeated words."""
    base_words = words(count, seed)
    return (
        " ".join(f"{word.upper()}!!" for word in base_words),
        " ".join(f"{word}###" for word in base_words),
        " | ".join(base_words),
        " ".join(word for word in base_words[: count // 5] for _ in range(5)),
    )[seed % 4]
