"""Small synthetic corpora and pure-Python reference implementations of the operators."""

import random
import re
from collections.abc import Iterable

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING"

# Synthetic edge cases: whitespace variants, non-ASCII case mappings, combining marks,
# out-of-vocabulary characters and special token literals.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "  Two  WORDS\n",
    "two words",
    "no break em　wide\x85next\x1cfile",
    "ÉCOLE İstanbul ΟΔΟΣ Straße é ́a",
    "日本語 \U0001d518\U0001f600 \x00 � ▁mark▁",
    "it's 12,345.6 <|endoftext|> <s></s><unk> ﬁ ① ＡＢ",
]


def generate_text(seed: int, n_words: int, vocabulary: int = 100_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words with new ones."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}
