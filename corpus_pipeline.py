"""Prepare raw documents for training: quality filtering, deduplication, source mixing and tokenization."""

from pyspark.sql import DataFrame, SparkSession

from firmlake.llm import recipe

STAGES = [
    ("quality_classifier", recipe.drop_low_quality),
    ("exact_dedup", recipe.drop_exact_copies),
    ("ngram_jaccard_join", recipe.drop_near_copies),
    ("source_mixing", recipe.mix),
    ("bpe_encoding", recipe.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a corpus directory and return the remaining documents, encoded as token IDs."""
    return recipe.run_stages(spark, STAGES, sf_dir)
