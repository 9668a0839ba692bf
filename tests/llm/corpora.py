"""Small test corpora. All texts, including the insults, are synthetic."""

import os
import random
from functools import cache

from tokenizers import Tokenizer

from airshed.llm.tokens import DEFAULT_VOCABULARY
from airshed.sources.tables import create_small_table

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu é".split()
INSULTS = ["gronkish", "skarnel", "wretchling"]


def prose(seed: int, words: int, per_line: int = 0) -> str:
    """Generate random text; different seeds are very unlikely to share long word n-grams."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3))) for _ in range(words)
    ]
    step = per_line or max(words, 1)
    return "\n".join(
        " ".join(tokens[start : start + step]) for start in range(0, words, step)
    )


def insulting(seed: int, words: int) -> str:
    """Generate toxic text in which every twentieth word is an insult."""
    tokens = prose(seed, words).split()
    tokens[::20] = random.Random(seed).choices(INSULTS, k=len(tokens[::20]))
    return " ".join(tokens)


# Null and duplicate IDs, duplicate rows, ties, blank and very long texts, and special characters.
EDGE_CASE_ROWS = [
    (-5, "Ünïcode ÀB  漢字 🙂 <|endoftext|>  it's\x00\r\n\ttabs\x0b\x0cand  spaces "),
    (1001, None),
    (1002, ""),
    (1003, " \n\t\n"),
    (1004, "one"),
    (1005, prose(1005, 40_000, per_line=37)),
    (1006, "x" * 30_000),
    (1007, prose(1007, 70, per_line=10)),
    (1007, prose(1007, 70, per_line=10)),
    (1008, prose(1008, 30)),
    (1008, prose(1009, 30)),
    (None, prose(1010, 25)),
    (None, None),
    (2**62, prose(1007, 70, per_line=10)),
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    row document original label fold score rank piece length ids lines fingerprint component
    matches removed_lines counts sums kept content payload _key text_hash
""".split()


def create_documents_df(spark, rows):
    """Create a DataFrame of document IDs and texts."""
    return create_small_table(spark, "doc_id long, text string", rows)


def add_conflicting_columns(df):
    """Add dummy columns with conflicting names, plus one whose name contains a dot."""
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in [*CONFLICTING_COLUMN_NAMES, "a.b"])
    )


def create_labels_df(spark, rows):
    """Create a DataFrame of document IDs with quality and toxicity labels."""
    return create_small_table(spark, "doc_id long, quality int, toxic int", rows)


@cache
def tokenizer(name: str = DEFAULT_VOCABULARY) -> Tokenizer:
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{name}")


def get_reference_token_ids(
    text: str | None, name: str = DEFAULT_VOCABULARY
) -> list[int]:
    """Return the token IDs from encoding the full text with the tokenizers library."""
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids
