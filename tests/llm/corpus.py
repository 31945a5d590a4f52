"""Helpers for building small synthetic test corpora."""

import os
import random

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripledger.session import create_local_dataframe

CLASHING_NAMES = (
    "document",
    "row",
    "salt",
    "key",
    "words",
    "start",
    "count",
    "serial",
    "first",
    "a.b",
)

requires_tokenizers = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizers"
)


def create_df(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    return create_local_dataframe(spark, rows, StructType.fromDDL(schema))


def with_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns whose names collide with the operators' intermediate and output columns."""
    return df.withColumns(
        {name: F.lit("extra") for name in (*CLASHING_NAMES, *extra_names)}
    )


def generate_text(seed: object, num_words: int) -> str:
    """Generate deterministic text of random words, distinct for each seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstuvw", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InArrow", "InPandas"))
