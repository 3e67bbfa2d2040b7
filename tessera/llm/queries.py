"""Text-preparation jobs over a folder of tables (``documents``, ``pages``, ``embeddings``, ``conversations``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .backoff import backoff_scores
from .byte_pairs import encode_texts
from .importance import importance_sample
from .language import identify_language, learn_profiles
from .mixing import mix_documents
from .prefix_trie import prefix_trie
from .quality_rules import quality_verdicts
from .repeats import remove_repeats
from .segmentation import sample_segmentations
from .simhash import simhash_groups
from .storage import shared_path
from .url_rules import judge_urls
from .vectors import near_vector_groups
from .warc import read_warc, write_warc

# Host and path rules applied to crawled pages.
URL_RULES = """
SELECT * FROM VALUES
  ('org', '/', 'allow'),
  ('example.org', '/es/', 'block'),
  ('example.org', '/en/1', 'block'),
  ('com', '/fr/', 'allow'),
  ('com', '/de/', 'block')
AS rules(host, path, verdict)
"""

# Powers of the token counts that set the mix: rare languages and sources gain most.
MIX = {"source": 0.7, "topic": 0.8, "lang": 0.6}

# The vocabulary below TOKENIZER_DIR that documents are segmented with.
VOCABULARY = "piece_bpe_32k.model"
# The vocabulary below TOKENIZER_DIR that documents are encoded with.
BYTE_VOCABULARY = "byte_bpe_50k.json"


def vocabulary_path(name: str = VOCABULARY) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every crawled page by its URL."""
    judged = judge_urls(read_table(spark, sf_dir, "pages"), spark.sql(URL_RULES))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text measures and a quality verdict for every document."""
    return quality_verdicts(read_table(spark, sf_dir, "documents")).drop("lang", "source", "limits")


def document_simhash(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash_groups(read_table(spark, sf_dir, "documents"))


def document_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the documents outside the held-out quarter."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    profiles = learn_profiles(docs.filter(~held_out))
    return (identify_language(docs.select("doc_id", "text", held_out.alias("held_out")), profiles)
            .select("doc_id", "held_out", "lang_pred", "score"))


def page_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every crawled page as WARC files below the checkpoint folder and read the records back."""
    records = read_warc(write_warc(read_table(spark, sf_dir, "pages"), shared_path(spark, "warc")))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents drawn to a smoothed mix of sources, languages and topics, with how often to use each."""
    drawn = mix_documents(read_table(spark, sf_dir, "documents"), MIX)
    return drawn.select("doc_id", "source", "lang", "topic", "expected", "copies")


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return near_vector_groups(read_table(spark, sf_dir, "embeddings"))


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each document loses and keeps when strings of 400 bytes that occur twice are removed."""
    cleaned = remove_repeats(read_table(spark, sf_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cleaned.select("doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
                          F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_segmentations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Two sampled segmentations of every document, with a digest of the text that their ids decode to."""
    encoded = sample_segmentations(read_table(spark, sf_dir, "documents"), vocabulary_path(), samples=2, decode=True)
    return encoded.select("doc_id", "sample", "ids", "log_prob", "log_inclusion", F.md5("text").alias("text_md5"))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stupid-backoff score of every document under the trigram counts of all other documents."""
    return backoff_scores(read_table(spark, sf_dir, "documents"), order=3)


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of the token ids of every document and of the text that they decode to."""
    encoded = encode_texts(read_table(spark, sf_dir, "documents"), vocabulary_path(BYTE_VOCABULARY), decode=True)
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def document_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weights of all documents towards the benchmark's texts, and the tenth that is drawn by them."""
    return importance_sample(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def conversation_prefixes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The prefix trie of all conversations, rebuilt with up to five first turns of the first one of their hundred."""
    conv = F.col("conv_id")
    return prefix_trie(read_table(spark, sf_dir, "conversations"), base=conv - conv % 100, head=F.crc32(conv.cast("string")) % 6)
