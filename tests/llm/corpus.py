"""Helpers for building small test corpora. All text is synthetic."""

from collections.abc import Hashable, Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "an be ci do el fu ga hé is jo ka lü mi no op pa ru si to ve".split()

# Column names the operators use internally, plus some that can cause problems in any query plan.
INTERNAL_COLUMN_NAMES = (
    "id key row rest spread bucket path slot found data draw origin fingerprint count host content page "
    "group node _route _salt _key __ a.b col1"
).split()


def generate_text(seed: int, n_words: int) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id bigint, text string").coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(f"own {name}").alias(name) for name in INTERNAL_COLUMN_NAMES)
    )


def assert_clashing_columns_kept(rows: list) -> None:
    assert rows and all(
        row[name] == f"own {name}" for row in rows for name in INTERNAL_COLUMN_NAMES
    )


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component, computed by merging sets."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            small, large = sorted((components[a], components[b]), key=len)
            large |= small
            components.update(dict.fromkeys(small, large))
    return {node: min(component) for node, component in components.items()}


def plan_text(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_schemas(df: DataFrame) -> str:
    """Return the schemas of all shuffle exchanges in the physical plan as one string."""
    stack = [df._jdf.queryExecution().executedPlan().initialPlan()]
    schemas = []
    while stack:
        node = stack.pop()
        stack += [node.children().apply(i) for i in range(node.children().size())]
        schemas += (
            [node.schema().catalogString()] if node.nodeName() == "Exchange" else []
        )
    return " ".join(schemas)
