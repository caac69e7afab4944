"""The default training corpus pipeline: operator settings and the stages that apply them.

Each stage is a function of the Spark session, the previous stage's documents and the corpus directory.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.llm.bpe import BytePairCodec
from firmlake.llm.corpus import WORD_PATTERN, Corpus, read_texts, sanitize_text
from firmlake.llm.exact_dedup import DigestIndex
from firmlake.llm.jaccard_join import drop_near_duplicates
from firmlake.llm.mixing import Dimension, Mixture, topic_by_keywords
from firmlake.llm.quality import OrdinalModel, fit_ordinal_model
from firmlake.llm.staging import materialize
from firmlake.llm.vocabulary import ByteVocabulary, tokenizer_path
from firmlake.operators.skew import balanced_join
from firmlake.scratch import scratch_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

TOKENIZER_FILE = "byte_bpe_50k.json"

# Grades: 0 is low quality and toxic, 1 low quality, 2 well written but toxic, and 3 clean.
CLEAN_GRADE = 3

# The fraction of tokens to sample, and the exponent applied to the current shares, which upweights small groups.
MIXTURE_BUDGET = 0.6
MIXTURE_EXPONENT = 0.7

# Keywords that identify a document as legal text, code or configuration, or correspondence.
TOPIC_KEYWORDS = {
    "legal": ("License", "license", "Copyright", "rights reserved"),
    "technical": (" = ", "://"),
    "correspondence": ("@",),
}


def load_vocabulary(tokenizer_dir: str | None = None) -> ByteVocabulary:
    """Load the vocabulary used to count tokens and encode the corpus."""
    return ByteVocabulary.load(tokenizer_path(TOKENIZER_FILE, tokenizer_dir))


def fit_quality_model(corpus: Corpus) -> OrdinalModel:
    """Fit a quality model to the corpus's rated documents, ignoring ratings that lack ``quality`` or ``toxic``."""
    grade = (2 * F.col("quality") + 1 - F.col("toxic")).alias("grade")
    ratings = materialize(corpus.labels().select("doc_id", grade).dropna().distinct())
    return fit_ordinal_model(
        balanced_join(corpus.documents().select("doc_id", "text"), ratings, "doc_id")
    )


def count_words(text: Column | str) -> Column:
    """Count whitespace-separated words, which mixtures use as a tokenizer-independent token count."""
    return F.regexp_count(sanitize_text(text), F.lit(WORD_PATTERN)).cast("long")


def calibrate_default_mixture(docs: DataFrame) -> Mixture:
    """Calibrate the default mixture of sources, languages and topics on ``docs``."""
    topic = topic_by_keywords("text", TOPIC_KEYWORDS, default="general")
    dimensions = {
        "source": Dimension(F.col("source"), exponent=MIXTURE_EXPONENT),
        "lang": Dimension(F.col("lang"), exponent=MIXTURE_EXPONENT),
        "topic": Dimension(topic, exponent=MIXTURE_EXPONENT),
    }
    return Mixture.fit(docs, dimensions, count_words("text"), MIXTURE_BUDGET)


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents at least 50% likely to be clean, dropping blank ones. If there are no ratings, keep all."""
    return fit_quality_model(Corpus(spark, data_dir)).select(docs, CLEAN_GRADE)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace and keeping one row with the smallest id. Null text counts as empty."""
    with DigestIndex(spark, scratch_path(spark, "digests")) as index:
        return index.new_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row with the smallest id from each cluster of near-duplicates. Blank texts never match."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample the default mixture. A null source or language is its own category; duplicate rows get the same result."""
    return calibrate_default_mixture(docs).sample(docs)


def tokenize(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source``, ``token_ids`` and ``n_tokens`` for each row; null text has no tokens.

    The token ids are also decoded, and ``decoded_sha256`` lets consumers verify them against the original text.
    """
    codec = BytePairCodec(load_vocabulary(tokenizer_dir))
    encoded = docs.select(
        "doc_id", "lang", "source", codec.round_trip("text").alias("trip")
    )
    n_tokens = F.size("trip.token_ids").cast("long")
    digest = F.sha2("trip.decoded", 256)
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        "trip.token_ids",
        n_tokens.alias("n_tokens"),
        digest.alias("decoded_sha256"),
    )


def run_stages(
    spark: SparkSession, stages: Sequence[tuple[str, Stage]], data_dir: str
) -> DataFrame:
    """Run stages in order on a corpus's documents. Each result is written to shared scratch storage and read back."""
    docs = Corpus(spark, data_dir).documents()
    for name, stage in stages:
        path = scratch_path(spark, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = read_texts(spark, path)
    return docs
