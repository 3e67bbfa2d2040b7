"""Preparation of a training corpus: stages that each take documents and keep, clean or encode them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.language import UNKNOWN, identify_language, learn_profiles
from tessera.llm.mixing import mix_documents
from tessera.llm.queries import MIX, vocabulary_path
from tessera.llm.repeats import remove_repeats
from tessera.llm.segmentation import sample_segmentations
from tessera.llm.simhash import drop_near_copies
from tessera.llm.storage import written

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# Length in bytes from which repeated strings go: 99 in 100 passages of 50 words are longer.
REPEAT_BYTES = 240


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in a language that the labels teach; the prediction replaces the label."""
    found = identify_language(docs, learn_profiles(docs))
    return found.filter(F.col("lang_pred") != UNKNOWN).withColumn("lang", F.col("lang_pred")).select(*COLUMNS)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    return drop_near_copies(docs).select(*COLUMNS)


def remove_long_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that occur more than once; those with nothing left go."""
    text = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"))  # characters that a cut has split
    text = F.when(F.size("spans") == 0, F.col("text")).otherwise(text)
    cleaned = remove_repeats(docs, REPEAT_BYTES).withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))
    return cleaned.filter("n_chars > 0").select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn so that sources, languages and topics approach their target shares; each row is one use."""
    uses = F.explode(F.sequence(F.lit(1), F.col("copies")))
    return mix_documents(docs, MIX).withColumn("use", uses).select(*COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Two sampled sequences of piece ids for each document."""
    return sample_segmentations(docs, vocabulary_path(), samples=2)


STAGES = [
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", keep_one_of_near_copies),
    ("suffix-array dedup", remove_long_repeats),
    ("mixing sources to target weights", mix_sources),
    ("SentencePiece encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder; each stage starts from what the last one wrote."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), "corpus")
    return STAGES[-1][1](spark, docs, sf_dir)
