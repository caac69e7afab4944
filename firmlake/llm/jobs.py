"""Predefined jobs for a corpus directory. Each applies one operator to a full table and returns row-level results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.llm import recipe
from firmlake.llm.corpus import Corpus
from firmlake.llm.exact_dedup import DigestIndex
from firmlake.llm.jaccard_join import assign_similarity_classes
from firmlake.llm.language_id import fit_language_model
from firmlake.llm.line_dedup import remove_repeated_lines
from firmlake.llm.quality import is_accepted
from firmlake.llm.substring_dedup import remove_repeated_spans
from firmlake.llm.token_counts import LongestMatchCounter
from firmlake.llm.top_k import quantize, top_k
from firmlake.scratch import scratch_path


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a near-duplicate class and count its matches (Jaccard >= 0.8 on five-word shingles)."""
    return assign_similarity_classes(Corpus(spark, data_dir).documents()).drop(
        "document"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's words and subword tokens, using greedy longest-match tokenization."""
    counts = LongestMatchCounter(recipe.load_vocabulary(tokenizer_dir).pieces).count(
        "text"
    )
    return (
        Corpus(spark, data_dir)
        .documents()
        .select("doc_id", counts.alias("counts"))
        .select("doc_id", "counts.*")
    )


def exact_duplicates(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Ingest documents into a digest index (new unless ``index_dir`` is set) and flag the row to keep per text."""
    with DigestIndex(spark, index_dir or scratch_path(spark, "digests")) as index:
        dedup_results = index.ingest(Corpus(spark, data_dir).documents())
    return dedup_results.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbors of every 100th embedding by inner product, with vectors quantized to 1/1024."""
    vectors = (
        Corpus(spark, data_dir)
        .embeddings()
        .select("vec_id", quantize(F.col("embedding"), 1024).alias("vector"))
    )
    return top_k(vectors.where(F.col("vec_id") % 100 == 0), vectors, k=10)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word spans that occur in an earlier document. Return word counts and a digest of the remaining text."""
    deduplicated = remove_repeated_spans(Corpus(spark, data_dir).documents())
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document. Return its token count and digests of the token ids and decoded text."""
    tokenized = recipe.tokenize(
        spark, Corpus(spark, data_dir).documents(), data_dir, tokenizer_dir
    )
    return tokenized.select(
        "doc_id",
        "n_tokens",
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        "decoded_sha256",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    return remove_repeated_lines(Corpus(spark, data_dir).documents())


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text, holding 25% of documents out of training for evaluation."""
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)
    )
    docs = Corpus(spark, data_dir).documents()
    model = fit_language_model(docs.where(~is_held_out))
    predictions = docs.select(
        "doc_id",
        is_held_out.alias("held_out"),
        model.predict("text").alias("prediction"),
    )
    return predictions.select("doc_id", "held_out", "prediction.*").withColumnRenamed(
        "lang", "lang_pred"
    )


def corpus_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sampling probabilities that rebalance sources, languages and topics, and flag the sampled documents."""
    docs = Corpus(spark, data_dir).documents()
    sampling_results = recipe.calibrate_default_mixture(docs).draw(docs)
    n_tokens = recipe.count_words("row.text").alias("n_tokens")
    return sampling_results.select(
        "row.doc_id",
        "row.source",
        "row.lang",
        "cell.topic",
        n_tokens,
        "probability",
        "sampled",
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected grade and probability of being clean. Set ``kept`` if the latter is >= 0.5."""
    corpus = Corpus(spark, data_dir)
    grades = recipe.fit_quality_model(corpus).grade("text", recipe.CLEAN_GRADE)
    graded = (
        corpus.documents()
        .select("doc_id", grades.alias("grades"))
        .select("doc_id", "grades.*")
    )
    return graded.withColumn("kept", is_accepted(F.col("tail_probability")))
