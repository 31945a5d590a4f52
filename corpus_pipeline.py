"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the data directory containing the
``labels`` and ``benchmark`` tables. All stages except the last preserve the input schema, including extra columns.
Every stage processes texts of any length without truncation and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.llm import decontamination, packing, pii, queries, simhash
from tripledger.llm.frames import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Null text is scored as empty text, and duplicate rows get the same score. If there are no labels, all rows are kept.
    """
    score = queries.learned_quality_score(
        docs, queries.read_table(spark, sf_dir, "labels")
    )
    return docs.filter(score >= queries.QUALITY_THRESHOLD)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest id in each SimHash group.

    Null and blank texts form a single group, exact duplicates collapse to one row, and null ids sort last.
    """
    return simhash.drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that share a passage with a benchmark item.

    Each row is checked independently, even if its id is null or duplicated. Rows with null or empty text are kept.
    """
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII and adjust ``n_chars`` by the change in text length.

    No rows are dropped, and nulls are preserved.
    """
    pseudonymized_df = pii.pseudonymize(
        docs.select(F.struct("*").alias("row"), "text"),
        queries.get_pseudonym_key(spark),
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length_delta = F.zeroifnull(F.length("text") - F.length("row.text"))
        row = row.withField("n_chars", F.col("row.n_chars") + length_delta)
    return pseudonymized_df.select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into chunks of token ``ids`` and assign each chunk a position in a training sequence.

    Null or empty text yields one chunk containing only the end token. Duplicate rows are packed separately.
    """
    return packing.pack(queries.tokenize_with_checksums(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", keep_uncontaminated),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
