"""Small test corpora and helpers. All text is synthetic."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from tokenizers import Tokenizer

from funnelmart.llm.tokenization import Vocabulary

Document = tuple[int | None, str | None]

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = "key row payload passes word bits content place seed set node item data size".split()


def generate_text(seed: int, num_words: int, syllables: list[str] = SYLLABLES) -> str:
    """Generate random words. Texts from different seeds share no long word sequence."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_words(text: str, num_replacements: int, seed: int) -> str:
    """Replace ``num_replacements`` randomly chosen words with random tokens."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


EDGE_CASE_DOCUMENTS: list[Document] = [
    (900, None),
    (901, ""),
    (902, " \t\n"),
    (903, "12 + 34!"),
    (904, "Ünï 中文 😀 é x \x00 <|endoftext|>  it's"),
    (905, generate_text(905, 30_000)),
    (906, generate_text(906, 60)),
    (906, generate_text(906, 60)),
    (907, generate_text(907, 50)),
    (907, generate_text(908, 50)),
    (None, generate_text(909, 50)),
    (None, None),
    (-5, "a"),
]


def make_documents_df(spark: SparkSession, documents: list[Document]) -> DataFrame:
    """Build a documents DataFrame in three partitions, with extra columns to expose name collisions."""
    docs = (
        spark.createDataFrame(documents, "doc_id long, text string")
        .coalesce(3)
        .checkpoint()
    )
    extra_columns = {name: lit(name) for name in CONFLICTING_COLUMNS}
    return docs.withColumns(extra_columns | {"a.b": create_map(lit("k"), lit(1))})


def count_values(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each combination of values in the given columns."""
    return Counter(tuple(row) for row in df.select(*columns).collect())


def uses_python_workers(df: DataFrame) -> bool:
    """Return whether the physical plan sends rows to Python workers."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(marker in plan for marker in ("Python", "Arrow", "Pandas"))


def encode_documents(
    vocabulary: Vocabulary, documents: list[Document]
) -> list[np.ndarray]:
    """Encode each document directly with the tokenizer and append the end-of-text token ID."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    encodings = (
        tokenizer.encode(text or "", add_special_tokens=False) for _, text in documents
    )
    return [
        np.array([*encoding.ids, vocabulary.end_id], "<u4") for encoding in encodings
    ]
