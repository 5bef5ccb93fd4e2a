"""From raw documents to packed training sequences: toxic, repeated and leaked texts go, secrets are masked.

Each stage takes the documents that the one before it kept, written as Parquet, and decides on all of them. All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm.contamination import drop_contaminated
from tessera.llm.near_duplicates import keep_one_of_each
from tessera.llm.packing import pack_documents
from tessera.llm.secrets import mask_secrets
from tessera.llm.toxicity import drop_toxic
from tessera.session import materialize

STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each),
    ("contamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        documents = materialize(stage(spark, documents, sf_dir), name)
    return documents
