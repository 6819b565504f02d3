"""Small test corpora. All text is synthetic, including the noise and malformed bytes."""

from collections import Counter
from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    dict(doc_id="int64", text="string", lang="string", source="string", n_chars="int64")
)

_SYLLABLES = "ka lo mi ne su ta re vo di pa".split()


def generate_prose(
    seed: object, n_words: int, syllables: list[str] = _SYLLABLES
) -> str:
    """Generate sentences of random words, with a few sentences per line."""
    rng = Random(repr(seed))
    words = (
        "".join(rng.choices(syllables, k=rng.choice((1, 2, 3, 3, 4))))
        for _ in range(n_words)
    )
    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 3, 4, 1], k=n_words)
    return "".join(
        word + separator for word, separator in zip(words, separators)
    ).strip()


def replace_random_words(text: str, seed: object, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in ``text`` with unique tokens."""
    rng, words = Random(repr(seed)), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def make_doc(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> dict:
    return dict(
        doc_id=doc_id,
        text=text,
        lang=lang,
        source=source,
        n_chars=None if text is None else len(text),
    )


def make_docs(texts: Iterable[str | None], first_id: int = 0) -> list[dict]:
    return [make_doc(doc_id, text) for doc_id, text in enumerate(texts, first_id)]


def create_docs_df(spark: SparkSession, docs: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(docs), DOCUMENT_SCHEMA)
    ).repartition(3)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns whose names collide with the operators' output and internal columns."""
    internal_columns = "shard bucket node counts _salt _counts _group _fences _doc _cuts _lines _row _findings"
    return df.withColumns(
        {
            name: lit("mine")
            for name in (
                *internal_columns.split(),
                "score",
                "n_words",
                "kept",
                *extra_columns,
                "a.b",
            )
        }
    )


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the selected columns as a multiset of tuples, ignoring row order but counting duplicates."""
    return Counter(map(tuple, df.select(*columns).collect()))


EDGE_CASE_DOCS = [
    make_doc(9001, None),
    make_doc(9002, ""),
    make_doc(9003, " \t\r\n\v\f "),
    make_doc(9004, "One", None, None),
    make_doc(
        9005,
        "Żółć ÉCOLE é. 漢字, 😀 a\x1cb a\x85b \x00 İ ΟΔΟΣ. it's <|endoftext|> 3.14, a.. b?,\r\n\r\nend",
    ),
    make_doc(9006, "x" * 5000 + " " + "x" * 5000 + "y"),
    make_doc(9007, "again " * 300),
    make_doc(
        9008, "same line\nsame line\n same line\n\n\nsame line\r\n# * $ % & | < >"
    ),
    make_doc(9009, generate_prose("long", 30_000), None, "web"),
    make_doc(9010, generate_prose("twice", 80)),
    make_doc(9010, generate_prose("twice", 80)),
    make_doc(9011, generate_prose("one id", 60), "en", None),
    make_doc(9011, generate_prose("two texts", 70)),
    make_doc(None, generate_prose("no id", 50)),
    make_doc(None, generate_prose("no id either", 50)),
    make_doc(-(2**63), generate_prose("lowest", 40)),
    make_doc(2**63 - 1, generate_prose("highest", 40)),
]
