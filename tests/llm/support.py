"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from riskframe.runtime import create_literal_table
from tests.support import load

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc",
    "row",
    "id",
    "group",
    "words",
    "seed",
    "rules",
    "secrets",
    "hash",
    "slot",
    "kept",
    "grade",
)

Rows = list[tuple[int | None, str | None]]


def generate_text(n_words: int, seed: int, alphabet: str = "ghijklmnopqrstuvé") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def replace_words(text: str, positions: Iterable[int], seed: int = 0) -> str:
    """Return the text with the words at the given positions replaced by new ones."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"z{seed}z{position}"
    return " ".join(words)


def make_edge_case_rows(text: str) -> Rows:
    """Build edge cases from ``text``: nulls, blanks, a very long text, a duplicate row, and one id with two texts."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \n\t"),
        (9004, f"{generate_text(20_000, 9004)} 😀 {text}"),
        (9005, text),
        (9005, text),
        (9006, text),
        (9006, generate_text(12, 9006)),
        (None, text),
        (None, None),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def documents(spark, rows: Rows) -> DataFrame:
    return with_conflicting_columns(
        create_literal_table(spark, rows, "doc_id long, text string")
    )


def load_document_rows(folder: str) -> Rows:
    return list(
        zip(*load(folder, "documents").select(["doc_id", "text"]).to_pydict().values())
    )


def reference_connected_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Compute connected components by propagating the minimum label along edges until convergence."""
    edges = list(edges)
    labels = {node: node for edge in edges for node in edge}
    while active_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in active_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def assert_no_python_udfs(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(name in plan for name in ("Python", "Pandas", "Arrow"))
