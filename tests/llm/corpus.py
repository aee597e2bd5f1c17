"""Small test corpora. All text here, including low-quality and malformed samples, is synthetic."""

import os
import re
from collections.abc import Sequence
from functools import cache
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from starmart.llm.queries import TOKENIZER_FILE
from starmart.scratch import get_scratch_root
from starmart.sources.files import Folder
from tests.samples import make_df

COLUMNS = "doc_id BIGINT, text STRING"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One ONE oNe",
    "a\u00a0b \u2003 c\x85d\x1ce",
    "İstanbul \u212aelvin É é ß 𐌰𐌱 😀 漢字かな",
    "nul\x00byte and e\u0301",
    "line\nline\n\nline\r\n line\n \n ",
]

_SYLLABLES = "an ber cor du el fin ga ho is lum no ré st ti".split()


def prose(random: Random, words: int) -> str:
    """Generate text from random synthetic words, twelve per line."""
    random_words = (
        "".join(random.choices(_SYLLABLES, k=random.randint(1, 4)))
        for _ in range(words)
    )
    return "".join(
        word + (" " if i % 12 else ".\n") for i, word in enumerate(random_words, 1)
    ).strip()


def junk(random: Random, words: int) -> str:
    """Generate low-quality text with excessive symbols, capitalization or repetition."""
    clean_words = prose(random, words).split()
    noisy_variants = [
        " | ".join(clean_words),
        "$$$ ".join(clean_words),
        "!! ".join(clean_words).upper(),
        " ".join(clean_words[:9] * 20),
    ]
    return random.choice(noisy_variants)


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return make_df(spark, list(enumerate(texts)), COLUMNS)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns with the given names, plus one whose name needs quoting."""
    return df.withColumns(dict.fromkeys((*names, "odd.`name"), lit("extra")))


def split_words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    """Lowercase only the ASCII letters in the text."""
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def read_column_by_key(data_dir: str, table: str, key_col: str, value_col: str) -> dict:
    """Read a Parquet table into a dict mapping ``key_col`` to ``value_col``."""
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return dict(
        zip(
            arrow_table[key_col].to_pylist(),
            arrow_table[value_col].to_pylist(),
            strict=True,
        )
    )


def read_document_texts(data_dir: str) -> dict[int, str | None]:
    """Read the stored document texts, keyed by document ID."""
    return read_column_by_key(data_dir, "documents", "doc_id", "text")


def tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    """Return the path to a public tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def library_tokenizer() -> Tokenizer:
    """Load a reference tokenizer with the same vocabulary using the ``tokenizers`` library."""
    return Tokenizer.from_file(tokenizer_path())


def library_ids(text: str | None) -> list[int]:
    """Return the token IDs produced by the ``tokenizers`` library."""
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids


def uses_python_worker(df: DataFrame) -> bool:
    """Return whether evaluating the DataFrame would start a Python worker."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|InArrow|InPandas|ExistingRDD", plan))


def list_scratch_tables(spark: SparkSession) -> set[str]:
    """Return the names of the session's scratch tables currently in storage."""
    return set(Folder(spark, get_scratch_root(spark)).names("starmart/scratch-*"))
