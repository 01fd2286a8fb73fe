"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the data directory. All stages except
the last preserve their input columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import jobs
from feedlens.llm.corpus import read_documents, read_labels
from feedlens.llm.dedup.simhash import drop_near_duplicates
from feedlens.llm.mixing import apply_mix
from feedlens.llm.packing.pieces import tokenize_and_split
from feedlens.llm.packing.sequences import pack
from feedlens.llm.privacy.sanitising import sanitise
from feedlens.llm.toxicity.lexicon import toxicity_probability
from feedlens.sources.shared import get_checkpoint_dir, generate_unique_name

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at 4 MB unless the session already sets a limit.

    The default batch holds 10,000 documents, and both the JVM and Python retain buffers that large.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, "4m")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with toxicity >= 0.7. Null texts, empty texts and duplicate rows are kept."""
    _limit_arrow_batch_size(spark)
    lexicon = jobs.train_toxicity_lexicon(docs, read_labels(spark, sf_dir))
    return docs.filter(toxicity_probability("text", lexicon) < jobs.TOXICITY_THRESHOLD)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash group, keeping the lowest id. Texts with no words form one group."""
    _limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact identifiers and the terms that reveal them, then recompute ``n_chars``.

    No rows are dropped. A null text stays null and gets a null length.
    """
    return sanitise(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source mix, dropping those with no words.

    Each document appears at most twice, and copies keep their ``doc_id``. A null source is treated
    as its own source.
    """
    return apply_mix(docs, jobs.plan_standard_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize, split and pack all rows, including duplicates.

    Returns one row per piece with its token ``ids``, sequence and offset. A null or empty text
    produces one piece containing only the end-of-text token.
    """
    _limit_arrow_batch_size(spark)
    pieces = tokenize_and_split(docs, jobs.load_vocabulary(), jobs.SEQUENCE_TOKENS)
    return pack(
        pieces.withColumn("ids_crc32", F.crc32("ids")), jobs.SEQUENCE_TOKENS
    ).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_copies),
    ("pii", remove_personal_data),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed pieces.

    Each stage writes its output as Parquet under ``work_dir`` for the next stage to read.
    ``work_dir`` defaults to a new directory in ``spark.checkpoint.dir``.
    """
    work_dir = work_dir or f"{get_checkpoint_dir(spark)}/{generate_unique_name()}"
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs
