"""Small test corpora. All text is synthetic, including any addresses and numbers."""

from __future__ import annotations

import random

from tests.support import make_df

DOCUMENTS = "doc_id bigint, text string"

# Column names that the operators use internally, plus one that requires quoting.
CLASHING_COLUMNS = [
    "key",
    "_0",
    "_salt",
    "id",
    "count",
    "spans",
    "edits",
    "counts",
    "cutoffs",
    "a.b",
]

_SYLLABLES = "an ber ce do el fu gi ho in ja ko lu mé no or pa ri så tu ve".split()


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(_SYLLABLES, k=3)) for _ in range(n_words))


def edited(text: str, n_edits: int, seed: int) -> str:
    """Return ``text`` with ``n_edits`` random words replaced by unique tokens."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{seed}y{index}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "one"),
    (9005, "Ünï 世界 🙂 no break \x00 end"),
    (9006, generate_text(9006, 90)),
    (9006, generate_text(9006, 90)),
    (9007, generate_text(1, 30)),
    (9007, generate_text(2, 30)),
    (None, generate_text(3, 40)),
    (None, None),
    (-5, generate_text(4, 30_000)),
]


def documents(spark, rows, n_partitions: int = 3):
    return make_df(spark, DOCUMENTS, rows).repartition(n_partitions)


def with_clashing_columns(df):
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CLASHING_COLUMNS))


def keeps_clashing_columns(rows) -> bool:
    return all(row[name] == "mine" for row in rows for name in CLASHING_COLUMNS)


def min_connected_ids(ids: list, edges) -> list:
    """Return the minimum ID in each item's connected component. ``edges`` are index pairs."""
    parents = list(range(len(ids)))

    def find_root(index: int) -> int:
        while parents[index] != index:
            parents[index] = index = parents[parents[index]]
        return index

    for src, dst in edges:
        parents[find_root(src)] = find_root(dst)
    components: dict[int, list] = {}
    for index, item_id in enumerate(ids):
        components.setdefault(find_root(index), []).extend(
            [] if item_id is None else [item_id]
        )
    return [
        min(components[find_root(index)], default=None) for index in range(len(ids))
    ]
