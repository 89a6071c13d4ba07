"""Synthetic test documents: random text and edge-case rows."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING"

# Column names that the operators use internally or return, plus names that need quoting.
CONFLICTING_COLUMNS = (
    "id row block count n size before key words lines rule host spans shard slot digest n_words"
    " N_Removed n_tokens token_ids fingerprint cluster_id kept license offset _0 _carried0 a.b a`b"
).split()


def generate_text(n_words: int, seed: object = 0, letters: int = 5) -> str:
    """Generate random words of about `letters` characters each, 12 words per line."""
    rng = Random(str(seed))
    words = (
        "".join(
            rng.choices("abcdefghijklmnopqrstuvwxyzé", k=letters + rng.randint(-2, 2))
        )
        + ("\n" if i % 12 == 11 else " ")
        for i in range(n_words)
    )
    return "".join(words).rstrip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "it's  we'll\u00a0 \u2003 x\x1c y\x85 \n\n\n  z\u3000\n",
    "日本語 🙂🙂 e\u0301 \x00 ß İ <|endoftext|> 12345 ٣",
    "a" * 5_000,
    "la " * 200,
    generate_text(30_000, "long"),
    generate_text(60, "twice"),
    generate_text(60, "twice"),
]
EDGE_CASE_ROWS = [
    (doc_id, text, "en", "web") for doc_id, text in enumerate(EDGE_CASE_TEXTS)
]
EDGE_CASE_ROWS += [(-5, generate_text(50, "repeated"), None, None)] * 2 + [
    (None, generate_text(50, "no id"), "en", None)
]


def make_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame from `texts`, with sequential IDs starting at 0."""
    return spark.createDataFrame(
        [(i, text, "en", "web") for i, text in enumerate(texts)], SCHEMA
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each of `CONFLICTING_COLUMNS` missing from `df`, with its name as the literal value."""
    return df.select(
        "*",
        *(
            lit(name).alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of `df`, or the final executed plan if an action has run."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
