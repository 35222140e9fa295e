"""Synthetic test data and brute-force reference helpers that share no code with the operators."""

import random
import re
from collections.abc import Hashable, Mapping
from itertools import combinations

from hypothesis import strategies as st
from pyspark.sql import DataFrame, Row, SparkSession

from tests.support import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "\x00 nul \x00",
    "Ärger ÄRGER İi ſK  　  漢字かな 😀😀 é",
    "it's I'LL don't  we've\r\n\r\n  12,345.67 <|endoftext|> \\ tail  ",
]
# Short texts made of characters that exercise the boundary cases of the splitting rules.
EDGE_CASE_TEXT_STRATEGY = st.text(
    " \n\t\r\x0b\x1c\x85  　'.!_abestlT09é©€漢😀", max_size=40
)


def generate_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnop", vocabulary: int = 400
) -> str:
    """Generate text with skewed word frequencies from a vocabulary seeded by ``alphabet``."""
    vocab_rng = random.Random(alphabet)
    rng = random.Random(seed)
    lengths = (vocab_rng.randint(2, 8) for _ in range(vocabulary))
    vocab_words = ["".join(vocab_rng.choices(alphabet, k=length)) for length in lengths]
    return " ".join(
        rng.choices(
            vocab_words, [1 / (rank + 10) for rank in range(vocabulary)], k=num_words
        )
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_df(spark, "doc_id long, text string", enumerate(texts))


def collect_sorted(df: DataFrame) -> list[Row]:
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_shingles(items, width: int) -> set[tuple]:
    """Return all shingles of ``width`` items. Shorter input gives one; empty input gives none."""
    starts = range(max(len(items) - width + 1, min(len(items), 1)))
    return {tuple(items[start : start + width]) for start in starts}


def brute_force_connected_components(
    sets: Mapping[Hashable, set], min_jaccard_pct: int
) -> dict:
    """Map each key to the smallest key in its component, using all-pairs Jaccard similarity."""
    roots = {key: key for key in sets}
    for left, right in combinations(sets, 2):
        if roots[left] != roots[right] and (overlap := len(sets[left] & sets[right])):
            if 100 * overlap >= min_jaccard_pct * (
                len(sets[left]) + len(sets[right]) - overlap
            ):
                new_root, old_root = sorted([roots[left], roots[right]])
                roots = {
                    key: new_root if root == old_root else root
                    for key, root in roots.items()
                }
    return roots
